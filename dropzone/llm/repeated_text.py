"""Remove every byte that lies in a long string found more than once in a corpus.

Sorting all suffixes of a corpus would shuffle many times its size.  Instead:

1. Each string of ``LENGTH`` bytes is assigned to its core, the stretch of
   ``CORE`` bytes in it with the smallest hash.  Equal strings have equal cores.
   Neighbouring strings mostly share one, so a text shrinks to a short list of
   cores, each with the hash of everything its strings cover.
2. Cores found once are done.  Where a core's whole surroundings are found again,
   so are all of its strings.
3. The few surroundings that agree only in part are fetched, and their suffixes
   are sorted by core: prefix hashes and binary search give common extensions, a
   mergesort uses these to compare suffixes, and neighbours in the order are
   verified byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.llm.columns import documents, materialized
from dropzone.llm.rolling import PrefixHashes, merge_sorted, mixed
from dropzone.operators.lookups import join_small

LENGTH = 200
CORE = 64
#: Strings looked at together, which bounds memory on very long texts.
CHUNK = 1 << 19
#: Different surroundings of one core that are sorted in one task; beyond, their strings are counted.
CROWD = 4096
#: Surroundings of several cores that are sorted at a time.
BLOCK = 1024
#: Keys of texts with repeats that are broadcast at most; beyond, texts are joined by a shuffle.
MAX_KEYS = 2_000_000
PLACE_BITS = 20  # the number of strings in a stretch, beside its start
SPANS = "array<struct<start:bigint,end:bigint>>"


def stretches(text: bytes) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same core at the same place.

    Returns arrays of the core's hash, the hash of all that the strings cover, the
    first start, and the number of strings.
    """
    found = []
    data = np.frombuffer(text, np.uint8)
    for chunk in range(0, len(data) - LENGTH + 1, CHUNK):
        hashes = PrefixHashes(data[chunk:chunk + CHUNK + LENGTH - 1])
        every, width, span = mixed(hashes.every(CORE)), 1, LENGTH - CORE + 1
        smallest = every
        while width * 2 <= span:
            smallest = np.minimum(smallest[:-width], smallest[width:])
            width *= 2
        if width < span:
            smallest = np.minimum(smallest[:width - span], smallest[span - width:])
        # Of several cores in a string the last one counts, so a core that comes in on the right starts a new run.
        starts = np.flatnonzero(np.insert(smallest[1:] != smallest[:-1], 0, True) | (every[span - 1:] == smallest))
        counts = np.diff(np.append(starts, len(smallest)))
        around = mixed(hashes.of(starts, starts + counts + LENGTH - 1) + counts.astype(np.uint64))
        found.append((smallest[starts].view(np.int64), around.view(np.int64), starts + chunk, counts))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def _cores(texts: DataFrame) -> DataFrame:
    """All stretches of all texts (columns key, text): core, around, key and place."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(stretches(text.as_py()), key) for key, text in zip(batch.column(0).to_pylist(), batch.column(1))]
            found = [(*parts, np.full(len(parts[0]), key, np.int64)) for parts, key in found if len(parts[0])]
            if found:
                core, around, start, count, key = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([*map(pa.array, (core, around, key, (start << PLACE_BITS) + count))], ["core", "around", "key", "place"])

    return texts.mapInArrow(cut, "core bigint, around bigint, key bigint, place bigint")


def repeated_strings(surroundings: list[bytes], cores: np.ndarray) -> list[np.ndarray]:
    """For each surrounding, the starts of strings that another place under the same core holds too.

    ``cores`` numbers the core of each surrounding, ascending.
    """
    data = np.frombuffer(b"".join(surroundings), np.uint8)
    sizes = np.array([len(s) for s in surroundings])
    counts = sizes - LENGTH + 1
    offsets = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), counts)
    suffixes = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[owner]
    hashes = PrefixHashes(data)
    # Only suffixes that agree in their first half can be equal.
    half = mixed(hashes.of(suffixes, suffixes + LENGTH // 2) + cores[owner].astype(np.uint64))
    order = np.argsort(half, kind="stable")
    half = half[order]
    same = half[1:] == half[:-1]
    order = order[np.append(same, False) | np.insert(same, 0, False)]
    groups = np.unique(mixed(hashes.of(suffixes[order], suffixes[order] + LENGTH // 2) + cores[owner[order]].astype(np.uint64)), return_inverse=True)[1]
    ordered = merge_sorted(hashes, suffixes[order], groups, LENGTH)
    pairs = np.flatnonzero((groups[1:] == groups[:-1]) & (hashes.common(ordered[:-1], ordered[1:], LENGTH) == LENGTH))
    left, right = ordered[pairs], ordered[pairs + 1]
    for step in range(0, LENGTH, 8):  # equal hashes are no proof
        agree = (data[left[:, None] + np.arange(step, step + 8)] == data[right[:, None] + np.arange(step, step + 8)]).all(axis=1)
        left, right = left[agree], right[agree]
    found = np.unique(np.concatenate([left, right]))
    which = np.searchsorted(offsets, found, side="right") - 1
    return np.split(found - offsets[which], np.searchsorted(which, np.arange(1, len(sizes))))


def runs(starts: np.ndarray) -> list[tuple[int, int]]:
    """First start and end of the bytes covered by strings with neighbouring starts."""
    breaks = np.flatnonzero(np.diff(starts) > 1)
    return list(zip(starts[np.insert(breaks + 1, 0, 0)].tolist(), (starts[np.append(breaks, -1)] + LENGTH).tolist())) if len(starts) else []


def _sorted_matches(surroundings: DataFrame) -> DataFrame:
    """Repeated spans among surroundings (core, key, start, bytes), each core's in one task."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(rows: list[tuple]) -> pa.RecordBatch:
            numbers = np.unique([row[0] for row in rows], return_inverse=True)[1]
            found = [(row[1], row[2] + start, row[2] + end) for row, starts in zip(rows, repeated_strings([row[3] for row in rows], numbers))
                     for start, end in runs(starts)]
            return pa.RecordBatch.from_arrays([pa.array(values, pa.int64()) for values in (zip(*found) if found else ((), (), ()))], ["key", "start", "end"])

        waiting: list[tuple] = []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if len(waiting) >= BLOCK and row[0] != waiting[-1][0]:
                    yield spans(waiting)
                    waiting = []
                waiting.append(row)
        if waiting:
            yield spans(waiting)

    return surroundings.repartition("core").sortWithinPartitions("core").mapInArrow(match, "key bigint, start bigint, end bigint")


def _counted_matches(surroundings: DataFrame) -> DataFrame:
    """The same for cores with too many different surroundings for one task: strings are counted by their hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, start, data in zip(*(column.to_pylist() for column in batch.columns[1:])):
                strings = mixed(PrefixHashes(np.frombuffer(data, np.uint8)).every(LENGTH)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(strings), pa.array(np.full(len(strings), key)), pa.array(np.arange(start, start + len(strings)))],
                                                 ["string", "key", "start"])

    strings = surroundings.mapInArrow(cut, "string bigint, key bigint, start bigint")
    again = materialized(strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string"))
    return strings.join(again, "string").select("key", "start", (F.col("start") + LENGTH).alias("end"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Per text with repeats its ``key`` and ``spans``, unsorted and overlapping.

    ``texts`` has a row per document with a 64-bit hash of its text as ``key`` and
    the ``text`` as binary.  Copies of a text share a key and so their spans.
    """
    cores = _cores(texts)
    # Written first, so that the join below can split the rows of a core that very many texts share.
    again = materialized(cores.groupBy("core").agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high"))
                         .where("n > 1").select("core", (F.col("low") == F.col("high")).alias("alike")))
    found = materialized(cores.join(again, "core"))
    start, count = F.shiftright("place", PLACE_BITS), F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    span = (F.col("key"), start.alias("start"), (start + count + LENGTH - 1).alias("end"))
    mixed_cores = found.where(~F.col("alike"))
    kinds = materialized(mixed_cores.groupBy("core", "around").agg(F.count("*").alias("n"), F.min(F.struct("key", "place")).alias("one")))
    whole = mixed_cores.join(kinds.where("n > 1").select("core", "around"), ["core", "around"])

    # One place of every kind stands for it when surroundings are compared.
    crowds = kinds.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("least = 1")
    compared = kinds.join(crowds, "core").select("core", (F.col("kinds") > CROWD).alias("crowded"), "one.*")
    wanted = compared.groupBy("key").agg(F.collect_set(F.struct("core", "crowded", start.alias("start"), count.alias("count"))).alias("wanted"))
    here = _with_keys(texts, wanted)
    piece = F.col("text").substr(F.col("start").cast("int") + 1, (F.col("count") + LENGTH - 1).cast("int"))
    surroundings = materialized(here.select("key", "text", F.inline("wanted")).select("crowded", "core", "key", "start", piece.alias("bytes")).distinct())
    part = {crowded: surroundings.where(F.col("crowded") == crowded).drop("crowded") for crowded in (False, True)}
    spans = (found.where("alike").select(*span).unionByName(whole.select(*span))
             .unionByName(_sorted_matches(part[False])).unionByName(_counted_matches(part[True])))
    return spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _with_keys(texts: DataFrame, listed: DataFrame) -> DataFrame:
    """Texts joined with what is listed for their key; others are left out before any of them is shuffled, if possible."""
    return join_small(texts, listed.select("key"), "key", "left_semi", MAX_KEYS).join(listed, "key")


def cut_out(text: bytes, spans: list[dict]) -> dict:
    """The bytes outside all spans (``kept``), and the spans merged into maximal runs (``removed``)."""
    removed: list[dict] = []
    for span in sorted(spans, key=lambda span: span["start"]):
        if removed and span["start"] <= removed[-1]["end"]:
            removed[-1]["end"] = max(removed[-1]["end"], span["end"])
        else:
            removed.append(dict(span))
    edges = [0, *(edge for span in removed for edge in (span["start"], span["end"])), len(text)]
    return {"kept": b"".join(text[start:end] for start, end in zip(edges[::2], edges[1::2])), "removed": removed}


def _cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array([cut_out(text.as_py(), s) for text, s in zip(texts, spans.to_pylist())], pa.struct([("kept", pa.binary()), ("removed", pa.list_(run))]))


_cut_out.__annotations__ = {"texts": pa.Array, "spans": pa.Array, "return": pa.Array}


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, what is ``kept`` (binary) and what was ``removed``.

    Every byte goes that lies in a string of ``LENGTH`` bytes found again at any
    other place, in another document or the same one; the first occurrence goes
    too.  Strings do not cross documents.  ``removed`` lists the maximal runs
    (start, end) in bytes.  Null texts count as empty; repeated documents of at
    least ``LENGTH`` bytes remove each other; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.xxhash64(text).alias("key"), F.col(id_col).alias("id"), text.alias("text"))
    spans = materialized(repeated_spans(texts.select("key", "text")))
    function = F.arrow_udf(_cut_out, f"struct<kept:binary,removed:{SPANS}>")
    size = F.octet_length("text").cast("bigint").alias("n_bytes")
    touched = _with_keys(texts, spans).select(F.col("id").alias(id_col), size, function("text", "spans").alias("cut"))
    whole = join_small(texts, spans.select("key"), "key", "left_anti", MAX_KEYS)
    return (touched.select(id_col, "n_bytes", "cut.*")
            .unionByName(whole.select(F.col("id").alias(id_col), size, F.col("text").alias("kept"), F.expr(f"cast(array() as {SPANS})").alias("removed"))))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document is repeated text, and the digest of what is left."""
    return without_repeats(documents(spark, base)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
