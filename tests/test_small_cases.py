"""Small hand-checkable cases for grids, ordering, shard unions and feature indexing."""

import os

from pyspark.ml.feature import VectorAssembler, VectorIndexer

from dropzone.operators.histograms import grid_rows
from dropzone.sources.sinks import write_counts_text
from dropzone.sources.stats import read_shards


def test_grid_puts_bin_one_bottom_left_and_64_top_right(spark):
    counts = spark.createDataFrame([(1, 5), (64, 7)], "bin int, n long")
    rows = {r.grid_row: r for r in grid_rows(counts, "bin", "n").collect()}
    assert sorted(rows) == list(range(8))
    assert rows[0].c0 == 5 and rows[7].c7 == 7
    assert sum(sum(r[f"c{i}"] for i in range(8)) for r in rows.values()) == 12


def test_counts_are_written_in_byte_order(spark, tmp_path):
    counts = spark.createDataFrame([("Bin 2", 1), ("Bin 10", 2), ("Bin 1", 3)], "k string, n long")
    out = str(tmp_path / "counts")
    write_counts_text(counts, "k", "n", out)
    part = [f for f in os.listdir(out) if f.startswith("part")][0]
    assert open(os.path.join(out, part), encoding="utf-8").read().splitlines() == ["Bin 1\t3", "Bin 10\t2", "Bin 2\t1"]


def test_shard_read_twice_doubles_rows_and_aligns_columns(spark, tmp_path):
    # Made-up shards: the same shard twice and one with its columns reordered.
    a = tmp_path / "a.csv"
    b = tmp_path / "b.csv"
    a.write_text("match_id,player_kills\nm1,3\n")
    b.write_text("player_kills,match_id\n5,m2\n")
    both = read_shards(spark, [str(a), str(a), str(b)])
    assert sorted((r.match_id, r.player_kills) for r in both.collect()) == [("m1", "3"), ("m1", "3"), ("m2", "5")]


def test_unseen_category_gets_its_own_index(spark):
    train = VectorAssembler(inputCols=["x"], outputCol="raw").transform(
        spark.createDataFrame([(1.0,), (2.0,), (4.0,)], "x double"))
    model = VectorIndexer(inputCol="raw", outputCol="f", maxCategories=4, handleInvalid="keep").fit(train)
    new = VectorAssembler(inputCols=["x"], outputCol="raw").transform(spark.createDataFrame([(9.0,)], "x double"))
    assert model.transform(new).first().f[0] == 3.0


def test_positions_match_a_single_sorted_numbering(spark):
    from pyspark.sql import functions as F

    from dropzone.operators.ranking import positions

    # Made-up counts: two groups, one large, with many ties in the count.
    rows = [("a", f"v{i:05d}", (i * 7919) % 13) for i in range(3000)] + [("b", f"w{i}", i % 3) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, value string, n long")
    want = {}
    for g in ("a", "b"):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        want.update({(g, r[1]): i for i, r in enumerate(ordered)})
    # Without coalescing the large group spreads over several range partitions.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = positions(df, ["g"], [F.col("n").desc(), F.col("value")])
        assert ranked.select(F.spark_partition_id()).distinct().count() > 1
        got = {(r.g, r.value): r.position for r in ranked.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == want


def test_shards_record_their_file(spark, tmp_path):
    # Made-up shards without a source column.
    a = tmp_path / "agg_1.csv"
    b = tmp_path / "agg_2.csv"
    a.write_text("match_id,player_kills\nm1,3\n")
    b.write_text("player_kills,match_id\n5,m2\n")
    got = sorted((r.match_id, r.source_file) for r in read_shards(spark, [str(a), str(b)]).collect())
    assert got == [("m1", "agg_1.csv"), ("m2", "agg_2.csv")]
