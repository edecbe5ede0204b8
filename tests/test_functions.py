"""Column functions on small hand-built rows, odd values included."""

import math

import pytest
from pyspark.sql import functions as F

from dropzone.functions import measures as fm
from dropzone.sources import export as ex


def test_walk_per_ride_and_label(spark):
    rows = [(1000.0, 500.0, 0.5, "0.50"), (800.0, 100.0, 0.125, "0.13"), (200.0, 201.0, 1.005, "1.01"),
            (1000.0, 4.0, 0.004, "0.00"), (1.0, 1e7, 1e7, "10000000.00"), (0.0, 500.0, None, "NA"),
            (500.0, 0.0, None, "NA"), (-1.0, 5.0, None, "NA"), (float("nan"), 5.0, None, "NA"),
            (None, 5.0, None, "NA")]
    df = spark.createDataFrame([(r[0], r[1]) for r in rows], "ride double, walk double")
    out = df.select(fm.walk_per_ride("ride", "walk").alias("r")).select(
        "r", fm.ratio_label("r").alias("label")).collect()
    for (_, _, ratio, label), got in zip(rows, out):
        assert got["label"] == label
        if ratio is None:
            assert got["r"] is None
        else:
            assert math.isclose(got["r"], ratio)


def test_measure_parsing(spark):
    texts = [" 12 ", "1e3", "-1", "12,5", "NaN", "NA", "", None, "abc", ".5", "3."]
    want = [12.0, 1000.0, -1.0, None, None, None, None, None, None, 0.5, 3.0]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(fm.measure("t")).collect()]
    assert got == want


def test_angle_label_from_text(spark):
    texts = ["0.4", "0.5", "2.5", "359.4", "359.49", "359.5", "-0.4", "NA", "", None, "abc", " 90 "]
    want = ["0", "1", "3", "359", "359", "360", "0", "NA", "NA", "NA", "NA", "90"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(fm.angle_label_from_text("t")).collect()] == want


def test_area_bin_grid_layout(spark):
    pts = [(0.0, 0.0, 1), (100.0, 0.0, 2), (0.0, 100.0, 9), (799.0, 799.0, 64), (800.0, 0.0, None),
           (None, 0.0, None), (-1.0, 5.0, None)]
    df = spark.createDataFrame([(p[0], p[1]) for p in pts], "x double, y double")
    got = [r[0] for r in df.select(fm.area_bin("x", "y", F.lit(800.0), F.lit(8))).collect()]
    assert got == [p[2] for p in pts]


def test_bearing_from_killer_to_victim(spark):
    pts = [(1.0, 0.0, 0.0), (0.0, 1.0, 90.0), (-1.0, 0.0, 180.0), (0.0, -1.0, 270.0), (0.0, 0.0, 0.0)]
    df = spark.createDataFrame([(p[0], p[1]) for p in pts], "vx double, vy double")
    got = [r[0] for r in df.select(fm.bearing_degrees(F.lit(0.0), F.lit(0.0), "vx", "vy")).collect()]
    assert got == pytest.approx([p[2] for p in pts])


def test_whole_degree_keeps_360_apart(spark):
    df = spark.createDataFrame([(359.4,), (359.5,), (0.49,), (None,)], "a double")
    assert [r[0] for r in df.select(fm.whole_degree("a")).collect()] == [359, 360, 0, None]


def test_csv_split_quotes_and_short_rows(spark):
    lines = ['a,"x,y",,"q""z"', "", "a,", '"abc', "p,q"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r[0] for r in df.select(ex.split_fields("line")).collect()]
    assert got == [["a", "x,y", "", 'q"z'], [], ["a", ""], ['"abc'], ["p", "q"]]
    short = df.select(ex.field(ex.split_fields("line"), 3).alias("f")).collect()
    assert [r[0] for r in short] == ['q"z', None, None, None, None]


def test_select_fields_by_position(spark):
    df = spark.createDataFrame([("f.csv", 1, "a,b,c"), ("f.csv", 2, 'x,"y,z"'), ("f.csv", 3, "")],
                               "file_name string, line_no long, line string")
    got = [tuple(r) for r in ex.select_fields(df, {2: "third", 0: "first"}).collect()]
    assert got == [("x", None), (None, None)]
