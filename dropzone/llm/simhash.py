"""Near-duplicate documents by SimHash fingerprints and covering-code anchors.

Two fingerprints that differ in at most ``max_bits`` bits have a midpoint within
half that distance of both.  The anchors are the words of a covering code (a
perfect single-error code on 63 bits, the last bit free), so one anchor lies
within one bit of the midpoint.  Every fingerprint is therefore copied to all
anchors within the covering radius plus half the threshold, and fingerprints are
compared only where they meet at an anchor.  There are 2**58 anchors, and at two
bits at most 2,081 different fingerprints can meet at one, however large the
corpus or its groups of copies are.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.llm.columns import documents, materialized, text_function
from dropzone.llm.components import connected_components

HASH_SEED = 42
COVERING_RADIUS = 1
#: Hashes counted at once, which bounds memory on very long texts.
HASHES_PER_STEP = 1 << 18
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = np.arange(8) * 256


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A bit is set if it is set in more than half of the shingles' hashes, repeats
    included.  Texts with fewer words than a shingle count as one shingle; texts
    without words have the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.append(gaps, len(joined))
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[-n:]
    counts = np.zeros((8, 8), np.int64)
    for at in range(0, n, HASHES_PER_STEP):
        spans = zip(starts[at:min(n, at + HASHES_PER_STEP)].tolist(), ends[at:at + HASHES_PER_STEP].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans], np.uint64)
        octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
        counts += np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(counts.ravel() * 2 > n, bitorder="little").view("<i8")[0])


def _signed(word: int) -> int:
    return word - (1 << 64) if word >> 63 else word


def anchors(fingerprints: Column, max_bits: int) -> Column:
    """All code words within the covering radius plus half of ``max_bits``, as an array.

    The parity checks of the code number the bits 1 to 63; flipping bits whose
    numbers XOR to the fingerprint's syndrome leads to a code word.
    """
    reach = COVERING_RADIUS + (max_bits + 1) // 2
    flips: list[list[int]] = [[] for _ in range(64)]
    for size in range(reach + 1):
        for bits in combinations(range(64), size):
            syndrome = mask = 0
            for bit in bits:
                syndrome ^= (bit + 1) % 64
                mask |= 1 << bit
            flips[syndrome].append(_signed(mask))
    checks = [sum(1 << bit for bit in range(63) if (bit + 1) >> k & 1) for k in range(6)]
    syndrome = sum(((F.bit_count(fingerprints.bitwiseAND(F.lit(mask))) % 2) * (1 << k) for k, mask in enumerate(checks)),
                   F.lit(0))
    # The smallest bigint has no literal of its own.
    rows = (",".join(f"{m}L" if m > -(1 << 63) else f"({m + 1}L - 1L)" for m in masks) for masks in flips)
    table = F.expr("array(" + ",".join(f"array({row})" for row in rows) + ")")
    return F.transform(F.element_at(table, syndrome.cast("int") + 1), lambda flip: fingerprints.bitwiseXOR(flip))


def _links_at(max_bits: int):
    """Links that connect the fingerprints at one anchor as their close pairs do, one per fingerprint."""

    def links(members: list[int]) -> list[dict]:
        words = np.sort(np.array(members, np.int64))
        near = np.bitwise_count((words[:, None] ^ words).view(np.uint64)) <= max_bits
        label, before = np.arange(len(words)), None
        while before is None or (label != before).any():
            before = label
            label = np.where(near, label, len(words)).min(axis=1)
        return [{"a": int(words[i]), "b": int(words[to])} for i, to in enumerate(label) if i != to]

    def apply(buckets: pa.Array) -> pa.Array:
        return pa.array([links(b) for b in buckets.to_pylist()],
                        pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    apply.__annotations__ = {"buckets": pa.Array, "return": pa.Array}
    return F.arrow_udf(apply, "array<struct<a:bigint,b:bigint>>")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (bigint) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id that can be reached over links,
    the document's own included.  Null and empty texts have the fingerprint 0 and
    are linked like any other.  Repeated rows stay repeated; documents with a
    null id are labelled but never name a component, so a group without any id
    has a null one.  Other columns of ``docs`` are ignored.

    Copies collapse to one row per fingerprint before any comparison.
    """
    sketch = text_function(lambda text: fingerprint(text, shingle_words), "bigint", pa.int64())
    prints = materialized(docs.select(F.col(id_col).alias("id"), sketch(F.col(text_col)).alias("fingerprint")))
    groups = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    meetings = (groups.select("fingerprint", F.explode(anchors(F.col("fingerprint"), max_bits)).alias("anchor"))
                .groupBy("anchor").agg(F.collect_set("fingerprint").alias("members")).where(F.size("members") > 1))
    links = meetings.select(F.inline(_links_at(max_bits)("members")))
    linked = connected_components(links).withColumnRenamed("node", "fingerprint")
    groups = groups.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    ids = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = groups.join(ids, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def simhash_components(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(documents(spark, base))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
