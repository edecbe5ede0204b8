"""Edge cases of parsing, ordering and models, with expected values worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from dropzone.functions.measures import measure, name_key
from dropzone.operators.models import naive_bayes_tier, spread
from dropzone.operators.ranking import positions
from dropzone.sources.export import split_fields
from dropzone.sources.sinks import write_report_csv


@pytest.mark.parametrize("line, fields", [
    (",b,c", ["", "b", "c"]),
    ("a,,", ["a", "", ""]),
    ('a,"the ""quick"", fox",c', ["a", 'the "quick", fox', "c"]),
    ('x"b,c"d,e', ['x"b,c"d', "e"]),
    ('a,"open,b', ["a", '"open', "b"]),
    ("one", ["one"]),
    ("", []),
])
def test_fields_split_at_commas_outside_quotes(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(split_fields("line")).first()[0] == fields


def test_number_must_end_with_the_text(spark):
    texts = ["12", "12\n", "1e3", " .5 ", "5x"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    assert [r[0] for r in df.select(measure("t")).collect()] == [12.0, None, 1000.0, 0.5, None]


def test_names_use_simple_case_mapping(spark):
    names = spark.createDataFrame([("ΟΔΟΣ",), ("İan",), (" Ab ",)], "n string").select(name_key("n")).collect()
    assert [r[0] for r in names] == ["οδοσ", "ian", "ab"]


def test_report_puts_na_last(spark, tmp_path):
    df = spark.createDataFrame([("NA", 1), ("zone", 2), ("Bin 10", 3), ("Bin 9", 4), ("bin", 5)], "label string, n int")
    number = F.regexp_extract("label", "^Bin ([0-9]+)$", 1).try_cast("int")
    write_report_csv(df, ("Label", "Count"), "label", "n", number, str(tmp_path / "r"))
    lines = [line for part in (tmp_path / "r").glob("part-*") for line in part.read_text().split("\n") if line]
    assert lines == ["Label,Count", "Bin 9,4", "Bin 10,3", "bin,5", "zone,2", "NA,1"]


def test_positions_with_further_columns(spark):
    df = spark.range(3000).select((F.col("id") % 2).alias("g"), ((F.col("id") * 7919) % 3000).alias("v"), F.lit("x").alias("more"))
    rows = positions(df, ["g"], [F.col("v")]).collect()
    for g in (0, 1):
        assert [r.position for r in sorted((r for r in rows if r.g == g), key=lambda r: r.v)] == list(range(1500))


def test_naive_bayes_keeps_the_number_of_an_empty_tier(spark):
    # No row is in tier 0; x has only two values and must not be recoded.
    data = [(1.0, 10.0, 1.0)] * 4 + [(1.0, 30.0, 9.0)] * 2 + [(2.0, 10.0, 9.0)] * 3
    df = spark.createDataFrame(data, "label double, x double, y double")
    got = [r[0] for r in df.select(naive_bayes_tier(df, ["x", "y"])).collect()]

    def best(x, y):
        scores = []
        for t in range(3):
            rows = [r for r in data if r[0] == t]
            sx, sy = sum(r[1] for r in rows) + 1, sum(r[2] for r in rows) + 1
            scores.append(math.log((len(rows) + 1) / (len(data) + 3)) + x * math.log(sx / (sx + sy)) + y * math.log(sy / (sx + sy)))
        return float(scores.index(max(scores)))

    assert got == [best(x, y) for _, x, y in data]


def test_layout_for_iterative_fits_follows_the_rows(spark):
    df = spark.range(500).select((F.col("id") % 37).cast("double").alias("a"), F.col("id").alias("b"))
    layouts = [[[tuple(r) for r in part] for part in spread(df.repartition(n)).rdd.glom().collect()] for n in (1, 3, 12)]
    assert layouts[0] == layouts[1] == layouts[2]


def test_raw_files_are_numbered_across_pieces(spark, tmp_path):
    # Made-up export lines; small pieces make several tasks share a file.
    from dropzone.sources.export import read_export_files

    files = {f"deaths_{n}.csv": ["header"] + [f"line {i}, \"é\"" * (i % 5) for i in range(400 * n)] for n in (1, 2, 3)}
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(line + "\n" for line in lines), encoding="utf-8")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = read_export_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((r.file_name, r.line_no, r.line) for r in found) == sorted((n, i, line) for n, lines in files.items() for i, line in enumerate(lines, 1))
