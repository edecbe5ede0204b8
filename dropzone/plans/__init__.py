"""Query plans: each function takes (spark, data folder) and returns a DataFrame.

The plans compose the sources, functions and operators of the library into
the reports described in the README.  They are lazy: nothing runs until the
caller acts on the returned DataFrame.
"""
