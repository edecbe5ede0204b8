"""dropzone: Spark-native analytics over battle-royale match telemetry.

The library turns three raw feeds -- per-player match statistics exported as
text shards, the live death feed and the enriched death export files -- into
the reports a match-analytics team asks for: where players die, from which
angle and distance, how they move, which play styles exist, whether finishing
tiers can be predicted and which weapons go together.

Every operator is a function from DataFrames (or Columns) to a DataFrame and is
expressed with built-in Spark SQL / DataFrame / MLlib operations so that
Catalyst can prune columns, push filters and aggregate partially before each
shuffle.
"""

__version__ = "0.1.0"
