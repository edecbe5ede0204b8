"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full sequences and a rest.  The
histogram of piece lengths decides which lengths share a sequence
(shortest-pack-first): lengths are placed from the longest to the shortest, each
into the sequences that are the emptiest so far.  Whole groups of equal sequences
are filled at once, so the plan depends on the number of different lengths, not of
documents.  Pieces then find their place by their rank among pieces of one length.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.llm.columns import documents, materialized, text_function
from dropzone.operators.ranking import positions

#: How the vocabulary splits a text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
END_ID = 0


@cache
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    # A relative path is looked up in the folder that TOKENIZER_DIR names on the executor.
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), vocabulary), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 max_tokens: int = 1024, vocabulary: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """Cut every document into pieces of at most ``max_tokens`` token ids.

    Returns the document's id, ``start`` (ids before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit numbers) and ``doc_tokens``.  Every document ends
    with the id 0, so null and empty texts are one piece of one id.  Repeated rows
    are cut like any other; further columns are ignored.  ``vocabulary`` is a file of
    byte-pair ranks, by itself or in the folder that TOKENIZER_DIR names.
    """

    def cut(text: bytes) -> list[dict]:
        ids = _encoding(vocabulary).encode_to_numpy(text.decode("utf-8", "replace"), allowed_special="all")
        ids = np.append(ids, END_ID).astype("<u4")
        return [{"start": at, "length": len(ids[at:at + max_tokens]), "ids": ids[at:at + max_tokens].tobytes(),
                 "doc_tokens": len(ids)} for at in range(0, len(ids), max_tokens)]

    pieces = text_function(cut, "array<struct<start:bigint,length:bigint,ids:binary,doc_tokens:bigint>>", pa.list_(
        pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())])))
    # Plain inline would first filter by the array's size, and so cut every text twice.
    return docs.select(id_col, F.inline_outer(pieces(F.col(text_col))))


def packing_plan(counts: dict[int, int], max_tokens: int) -> list[tuple[int, tuple[int, ...]]]:
    """Which lengths share a sequence: (number of such sequences, their lengths in order).

    ``counts`` holds the number of pieces of every length from 1 to ``max_tokens``.
    """
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = {}  # by free tokens

    def keep(packs: int, pattern: tuple[int, ...]) -> None:
        if packs:
            open_packs.setdefault(max_tokens - sum(pattern), []).append((packs, pattern))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left and (free := max(open_packs, default=0)) >= length:
            packs, pattern = open_packs[free].pop()
            if not open_packs[free]:
                del open_packs[free]
            filled = min(left, packs)
            keep(packs - filled, pattern)
            keep(filled, (*pattern, length))
            left -= filled
        room = max_tokens // length
        keep(left // room, (length,) * room)
        keep(1 if left % room else 0, (length,) * (left % room))
    return [pack for free in sorted(open_packs) for pack in open_packs[free]]


def pack(pieces: DataFrame, order: list[str], max_tokens: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``max_tokens``.

    The pieces of one sequence follow each other without gaps from offset 0.
    ``order`` names the columns that rank pieces of one length; rows that tie in
    them share out their places in any order.  An empty table stays empty.

    Only the histogram reaches the driver, at most ``max_tokens`` numbers.  The plan
    that is broadcast has a few rows per length, however many pieces there are.
    """
    pieces = materialized(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, ranked, sequences = [], dict.fromkeys(counts, 0), 0
    for packs, pattern in packing_plan(counts, max_tokens):
        offset = 0
        for length in pattern:
            slots.append((length, ranked[length], ranked[length] + packs, sequences, offset))
            ranked[length] += packs
            offset += length
        sequences += packs
    plan = pieces.sparkSession.createDataFrame(
        slots, "slot_length bigint, first_rank bigint, next_rank bigint, first_sequence bigint, offset bigint")
    ranks = positions(pieces, ["length"], [F.col(c) for c in order], "rank")
    found = (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("next_rank"))
    return ranks.join(F.broadcast(plan), found).select(
        *pieces.columns, (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")


def sequences(packed: DataFrame, max_tokens: int = 1024) -> DataFrame:
    """The token ids of every sequence (``sequence_id``, ``length``, ``ids``), ready for training.

    Sequences are filled up to ``max_tokens`` with zeros unless their length is a
    power of two; ``length`` counts the ids before that.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    whole = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
    padded = F.when(F.bit_count("length") == 1, F.col("ids")).otherwise(F.rpad("ids", 4 * max_tokens, F.lit(b"\0")))
    return whole.withColumn("ids", padded)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1,024 tokens, with a checksum of its ids."""
    pieces = token_pieces(documents(spark, base)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces, ["doc_id", "start"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
