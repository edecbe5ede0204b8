"""Find secrets in texts, and weaker parts of credentials where they complete each other.

Three patterns stand on their own: assignments to names like ``password``, access
key identifiers, and long hexadecimal runs.  Identifiers, mixed-character keys
and endpoints are too common to report alone; they count only if a complementary
part lies within reach: a secret for identifiers and endpoints, an identifier or
endpoint for a key.  The two must not overlap, and the path of a link is no key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.llm.columns import documents, materialized
from dropzone.operators.lookups import join_small

#: Spans in order of report where they start together.
KINDS = ("assign", "access", "hex", "identifier", "key", "endpoint")
BASE_KINDS = 3
ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
PATTERNS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "identifier": r"""(?i:client_?id|access_?key_?id|user_?name|account_?id|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{4,}""",
    # A link is passed over whole, so that only keys outside of links are left to group 1.
    "key": r"\b[a-z][a-z0-9+]{1,11}://[^\x20\x09-\x0D\"'<>]+|([A-Za-z0-9+/]{24,}={0,2})",
    "endpoint": r"\b[a-z][a-z0-9+]{1,11}://[A-Za-z0-9.-]+(?::[0-9]+)?",
}
#: Groups of the patterns that hold the value to judge, where that is not the whole match.
VALUE_GROUPS = {"assign": 2, "key": 1}
MIN_VALUE = 8
#: Characters between two parts of one credential.
REACH = 200
REDACTED = "[redacted]"
#: The parts that complete a part: secrets complete identifiers and endpoints, and the other way round.
SECRETS = (0, 2, 4)


def _wanted(kind: str, found: Column, values: Column) -> Column:
    """Whether each match counts, as an array of booleans."""
    if kind == "assign":
        return F.transform(values, lambda value: F.length(value) >= MIN_VALUE)
    if kind == "key":
        return F.transform(values, lambda run: run.rlike("[A-Z]") & run.rlike("[a-z]") & run.rlike("[0-9]"))
    return F.transform(found, lambda _: F.lit(True))


def _spans(kind: str, text: Column, found: Column) -> Column:
    """Spans (start, kind, end) of a pattern's matches, from the lengths of the matches and of the text between them."""
    pattern = F.lit(PATTERNS[kind])
    values = F.regexp_extract_all(text, pattern, F.lit(VALUE_GROUPS[kind])) if kind in VALUE_GROUPS else found
    pieces = F.arrays_zip(F.slice(F.split(text, PATTERNS[kind], -1), F.lit(1), F.size(found)).alias("gap"),
                          found.alias("match"), _wanted(kind, found, values).alias("wanted"))
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["wanted"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda end: end["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(none)


def _completed(parts: DataFrame) -> DataFrame:
    """Weak parts with a complementary part of the same text within reach: an interval join.

    Parts meet in stretches of ``REACH`` characters, where only a bounded number
    of them fits.  A part is copied to the stretches it touches, a partner also
    to their neighbours, so a part may be returned more than once.
    """
    secret = F.col("kind").isin(*SECRETS)

    def stretches(margin: int) -> Column:
        first, last = F.floor((F.col("start") - margin) / REACH), F.floor((F.col("end") + margin) / REACH)
        return F.explode(F.sequence(first, last)).alias("stretch")

    weak = parts.where(F.col("kind") >= BASE_KINDS).select("*", stretches(0), secret.alias("secret"))
    partners = parts.select("row", stretches(REACH), (~secret).alias("secret"), F.col("start").alias("from"), F.col("end").alias("to"))
    after, before = F.col("w.start") - F.col("p.to"), F.col("p.from") - F.col("w.end")
    near = (F.greatest(after, before) >= 0) & (F.greatest(after, before) <= REACH)
    same = (F.col("w.row") == F.col("p.row")) & (F.col("w.stretch") == F.col("p.stretch")) & (F.col("w.secret") == F.col("p.secret"))
    return weak.alias("w").join(partners.alias("p"), same & near, "left_semi").select("row", "start", "kind", "end")


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``text_hash`` and ``spans``.

    ``spans`` holds (start, kind, end) in characters, end exclusive, ordered by
    start and kind; ``kind`` is a position in ``KINDS``.  Null and empty texts have
    no spans; repeated documents give repeated rows; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                        *[F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)).alias(kind) for kind in KINDS])
    spans = F.concat(*[_spans(kind, F.col("text"), F.col(kind)) for kind in KINDS])
    scanned = materialized(found.select("id", F.xxhash64("text").alias("text_hash"), spans.alias("spans"))
                           .withColumn("row", F.monotonically_increasing_id()))
    parts = scanned.select("row", F.inline("spans"))
    linked = (_completed(parts).groupBy("row")
              .agg(F.collect_set(F.struct("start", "kind", "end")).alias("linked")))
    certain = F.filter("spans", lambda span: span["kind"] < BASE_KINDS)
    every = F.when(F.col("linked").isNull(), certain).otherwise(F.concat(certain, "linked"))
    return scanned.join(linked, "row", "left").select(F.col("id").alias(id_col), "text_hash", F.array_sort(every).alias("spans"))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """``docs`` with every found span replaced by a mark, overlapping spans by a single one.

    Rows and columns stay as they are otherwise; ``length_col`` names a column
    with the text's length to keep in step.
    """
    found = find_credentials(docs, id_col, text_col).where(F.size("spans") > 0).dropDuplicates([id_col, "text_hash"])
    found = found.select(F.col(id_col).alias("found_id"), F.col("text_hash").alias("found_hash"), F.col("spans").alias("found_spans"))
    here = docs[id_col].eqNullSafe(found["found_id"]) & (F.xxhash64(docs[text_col]) == found["found_hash"])
    text = docs[text_col]

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(F.lit(0), span["start"] - state["at"]))
        mark = F.when(span["start"] >= state["at"], F.lit(REDACTED)).otherwise(F.lit(""))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], gap, mark).alias("text"))

    clean = F.aggregate("found_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
                        lambda end: F.concat(end["text"], F.substring(text, end["at"] + 1, F.length(text))))
    new = {text_col: F.when(found["found_spans"].isNull(), text).otherwise(clean)}
    if length_col:
        size = F.length(new[text_col]).cast(docs.schema[length_col].dataType)
        new[length_col] = F.when(found["found_spans"].isNull(), docs[length_col]).otherwise(size)
    return join_small(docs, found, here, "left").select(*[new.get(c, docs[c]).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    names = F.array(*map(F.lit, KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    certain = F.filter("spans", lambda span: span["kind"] < BASE_KINDS)
    return find_credentials(documents(spark, base)).select(
        "doc_id", *[count(kind) for kind in KINDS[:BASE_KINDS]],
        F.sha2(written(certain), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
