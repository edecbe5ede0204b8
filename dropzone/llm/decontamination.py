"""Find benchmark passages, exact or lightly edited, inside documents.

The q-gram lemma: a passage of m characters that occurs with at most k edits
shares at least m - q + 1 - k*q of its q-grams with the text, all on diagonals
(text position minus passage position) no more than k apart.  Shared q-grams are
therefore counted per passage in overlapping bands of diagonals; only bands that
reach the bound are verified, by an alignment restricted to the band.

Indented code and rules of dashes repeat one q-gram very often.  Where a passage can
spare its most frequent q-grams they are not counted, and its bound is lower by as many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.llm.columns import documents, text_function
from dropzone.sources.tables import read_table

GRAM = 8
EDIT_RATE = 0.08
#: Benchmark characters matched (and broadcast) at a time; larger benchmarks take several passes.
BLOCK_CHARS = 2_000_000
#: Text characters searched at a time, which bounds memory on very long texts.
CHUNK_CHARS = 1 << 17
#: Passages with fewer characters than this occur by chance and are not looked for.
LEAST_CHARS = 2 * GRAM
#: A q-gram with more places than this in a block is left out of the count where possible.
COMMON_GRAM = 16
#: Shared q-grams counted at a time.
HITS_PER_STEP = 1 << 20
MATCH = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]))
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_FOLD = np.arange(128, dtype=np.uint32)
_FOLD[9:14] = 32
_FOLD[65:91] += 32


def characters(text: str) -> np.ndarray:
    """Code points with A-Z in lower case and every white space as a space, position by position."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").copy()
    ascii_ = points < 128
    points[ascii_] = _FOLD[points[ascii_]]
    return points


def grams(points: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` characters that start at each position."""
    hashes = points.astype(np.uint64)
    for step, factor in zip((1, 2, 4), _FACTORS):
        hashes = hashes[:-step] * factor + hashes[step:]
        hashes ^= hashes >> np.uint64(31)
    return hashes * _FACTORS[0]


class PassageIndex:
    """The q-grams of a block of benchmark passages, ready to match texts against."""

    def __init__(self, passages: list[tuple[int, str]], edit_rate: float = EDIT_RATE) -> None:
        known = [(item, characters(text.strip())) for item, text in passages if text]
        known = [(item, points) for item, points in known if len(points) >= LEAST_CHARS]
        self.ids = [item for item, _ in known]
        self.points = [points for _, points in known]
        lengths = np.array([len(points) for points in self.points], np.int64)
        # The bound must stay positive to mean anything, which limits the edits of short passages.
        self.edits = np.minimum((lengths * edit_rate).astype(np.int64), (lengths - GRAM) // GRAM)
        self.bounds = lengths - GRAM + 1 - self.edits * GRAM
        hashes = np.concatenate([np.zeros(0, np.uint64), *map(grams, self.points)])
        items = np.repeat(np.arange(len(known)), lengths - GRAM + 1)
        offsets = np.concatenate([np.zeros(0, np.int64), *(np.arange(n - GRAM + 1) for n in lengths)])
        _, inverse, places = np.unique(hashes, return_inverse=True, return_counts=True)
        common = places[inverse] if len(hashes) else np.zeros(0, np.int64)
        # Half of the bound is enough to tell a passage from chance.
        ranked = np.lexsort((-common, items))
        rank = np.arange(len(ranked)) - np.searchsorted(items, items[ranked])
        spared = ranked[(common[ranked] > COMMON_GRAM) & (rank < self.bounds[items[ranked]] // 2)]
        self.bounds -= np.bincount(items[spared], minlength=len(known))
        hashes, items, offsets = (np.delete(column, spared) for column in (hashes, items, offsets))
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.first, self.counts = np.unique(hashes[order], return_index=True, return_counts=True)
        self.items, self.offsets = items[order], offsets[order]
        self.shift = np.uint64(64 - max(10, int(len(hashes)).bit_length() + 5))
        self.maybe = np.zeros(1 << (64 - int(self.shift)), bool)
        self.maybe[hashes >> self.shift] = True
        self.widths = self.edits + 1
        self.overlap = int((lengths + 3 * self.widths).max(initial=0))

    def _bands(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Passages and first diagonals of the bands with enough shared q-grams."""
        at = np.flatnonzero(self.maybe[hashes >> self.shift])
        found = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        real = self.hashes[found] == hashes[at]
        at, found = at[real], found[real]
        if not len(at):
            return
        n_bands = len(hashes) + 2 * self.overlap
        steps = np.cumsum(self.counts[found]) // HITS_PER_STEP
        parts = [self._count(at[steps == step], found[steps == step], n_bands) for step in np.unique(steps)]
        keys, which = np.unique(np.concatenate([keys for keys, _ in parts]), return_inverse=True)
        shared = np.bincount(which, np.concatenate([shared for _, shared in parts])).astype(np.int64)
        # A band is two widths wide and overlaps its neighbours by one.
        following = np.minimum(np.searchsorted(keys, keys + 1), len(keys) - 1)
        both = shared + np.where(keys[following] == keys + 1, shared[following], 0)
        for key in keys[both >= self.bounds[keys // n_bands]].tolist():
            yield key // n_bands, key % n_bands * int(self.widths[key // n_bands]) - self.overlap

    def _count(self, at: np.ndarray, found: np.ndarray, n_bands: int) -> tuple[np.ndarray, np.ndarray]:
        """How many of some shared q-grams lie in each half band, which is numbered by passage and diagonal."""
        counts = self.counts[found]
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        which = np.repeat(self.first[found], counts) + nth
        items = self.items[which]
        # Diagonals may be negative where a passage begins before the chunk.
        band = (np.repeat(at, counts) - self.offsets[which] + self.overlap) // self.widths[items]
        return np.unique(items * n_bands + band, return_counts=True)

    def matches(self, text: bytes) -> list[dict]:
        """The passages found in a text: item_id, start, end (characters, end exclusive) and edits.

        Of overlapping finds of one passage the one with the fewest edits counts.
        """
        if not self.ids or len(text) < GRAM:
            return []
        points = characters(text.decode("utf-8", "replace"))
        best: list[tuple[int, int, int, int]] = []
        for chunk in range(0, len(points), CHUNK_CHARS):
            part = points[chunk:chunk + CHUNK_CHARS + self.overlap]
            if len(part) < GRAM:
                continue
            for item, diagonal in self._bands(grams(part)):
                passage, edits = self.points[item], int(self.edits[item])
                # Characters inserted near the start put it before all shared q-grams' diagonals.
                low = max(0, chunk + diagonal - edits)
                window = points[low:chunk + diagonal + 2 * (edits + 1) + len(passage) + edits]
                if found := align(passage, window, edits):
                    best.append((found[2], low + found[0], low + found[1], item))
        kept: list[tuple[int, int, int, int]] = []
        for edits, start, end, item in sorted(set(best)):
            if not any(item == i and start < e and s < end for _, s, e, i in kept):
                kept.append((edits, start, end, item))
        return [{"item_id": self.ids[item], "start": start, "end": end, "edits": edits}
                for edits, start, end, item in sorted(kept, key=lambda k: k[1:])]


def _ends(passage: np.ndarray, window: np.ndarray, most: int) -> np.ndarray:
    """Least edits between the passage and any stretch of the window that ends at each position.

    Only diagonals within ``most`` of the window's are filled.  Stops early, with costs
    above ``most``, once no stretch can stay within it.
    """
    far = most + 1
    ends = np.full(len(window) + 1, far)
    width = len(window) - len(passage) + 2 * most + 1
    if width <= most:
        return ends
    # Cell b of a row stands for the window position b - most places after the passage's.
    padded = np.concatenate([np.full(most, -1), window, np.full(width, -1)])
    steps = np.arange(width)
    costs = np.where(steps < most, far, 0)
    for done, character in enumerate(passage):
        row = costs + (padded[done:done + width] != character)
        np.minimum(row[:-1], costs[1:] + 1, out=row[:-1])
        costs = np.minimum.accumulate(row - steps) + steps
        if done % 8 == 7 and costs.min() > most:
            return ends
    at = len(passage) - most + steps
    inside = (at >= 0) & (at <= len(window))
    ends[at[inside]] = np.minimum(costs[inside], far)
    return ends


def align(passage: np.ndarray, window: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """Start, end and edits of the passage's best place in the window, if at most ``most`` edits do."""
    size = len(passage)
    for start in np.flatnonzero(window[:max(0, len(window) - size + 1)] == passage[0]).tolist():
        if np.array_equal(window[start:start + size], passage):
            return start, start + size, 0
    costs = _ends(passage, window, most)
    end = int(costs.argmin())
    if costs[end] > most:
        return None
    backwards = _ends(passage[::-1], window[:end][::-1], most)
    return end - int(np.flatnonzero(backwards == costs[end])[0]), end, int(costs[end])


def passage_blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                   block_chars: int = BLOCK_CHARS) -> Iterator[PassageIndex]:
    """Indexes over the benchmark's passages, each of about ``block_chars`` characters.

    A benchmark is a query set that is matched against all documents; only one
    block of it is held at a time.  Null texts and passages under ``LEAST_CHARS``
    characters, which would occur by chance, are skipped.
    """
    items = benchmark.select(F.col(id_col).cast("bigint").alias("item_id"), F.col(text_col).alias("text")).where("text is not null")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield PassageIndex([(row.item_id, row.text) for row in rows])


def passages_in(spark: SparkSession, index: PassageIndex, text: Column) -> Column:
    """The passages of one block found in ``text``, as an array of (item_id, start, end, edits)."""
    shared = spark.sparkContext.broadcast(index)
    return text_function(lambda data: shared.value.matches(data),
                         "array<struct<item_id:bigint,start:bigint,end:bigint,edits:int>>", MATCH)(text)


def leaked_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per benchmark passage found in a document: its id, item_id, start, end and edits.

    Letter case of A-Z and kinds of white space are ignored; up to 8 % of a
    passage's characters may be edited.  Documents without a passage, null and
    empty texts give no row; repeated documents give repeated rows; an empty
    benchmark gives an empty result.  Other columns of ``docs`` are ignored.
    """
    parts = [docs.select(F.col(id_col), F.inline(passages_in(docs.sparkSession, index, F.col(text_col))))
             for index in passage_blocks(benchmark)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for index in passage_blocks(benchmark):
        docs = docs.where(F.size(passages_in(docs.sparkSession, index, F.col(text_col))) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark passage found in the documents of a data folder."""
    return leaked_passages(documents(spark, base), read_table(spark, base, "benchmark"))
