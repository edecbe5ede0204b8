"""Score texts with a hashed maximum-entropy language model.

Words are factored into classes: a softmax over the classes, then one over the
groups of words in the class.  Frequent words have a group of their own; others
share theirs by their frequency.  Both choices have weights for hashed features of
the context: the word before, and the one before that with a gap.  Tasks take
gradient steps over all training tokens and share their weights after every round.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.llm.columns import documents, materialized
from dropzone.llm.labelled import fold

#: Words known to every task; the counts of all others are joined in.
COMMON_WORDS = 1 << 18
#: Classes, and groups of words in a class.
WIDTH = 32
GROUPS = WIDTH * WIDTH
HASH_SEED = 42
#: The table of weights grows with the training texts between these powers of two, which bounds a task's memory.
MIN_BITS, MAX_BITS, TOKENS_PER_WEIGHT = 16, 24, 4
#: Features whose weights travel together.
PART = 1 << 9
#: Tokens of a gradient step, and its length at a feature's first visit.
STEP_TOKENS, RATE = 2048, 0.5
#: Times that tasks share their weights, tasks at least, and tokens for one task.
ROUNDS, TRAINING_TASKS, TASK_TOKENS = 2, 6, 1 << 24
#: Bytes of text looked at together.
BUNCH = 1 << 17
#: The end of a text.  No word holds white space.
END = b"\n"
SUMS = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())])


def tokens(text: bytes) -> list[bytes]:
    """Words with A-Z in lower case, and the end of the text."""
    return [*text.lower().split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """Every token of the column ``text`` (binary) with its number of occurrences, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column(0):
                found.update(tokens(text.as_py() or b""))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def bunches(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Texts in lists of about ``BUNCH`` bytes, or a single longer text."""
    waiting, size = [], 0
    for text in texts:
        waiting.append(text)
        size += len(text) + 1
        if size >= BUNCH:
            yield waiting
            waiting, size = [], 0
    if waiting:
        yield waiting


class Vocabulary:
    """The common words, and the classes and groups of all words.

    Common words are put into groups of about equal mass in alphabetical order, so
    words with the same beginning are close; rare words go to a group by their hash.
    """

    def __init__(self, words: list[bytes], counts: np.ndarray, hashed: np.ndarray, total: int, distinct: int, once: int) -> None:
        """``hashed`` has the tokens by the group of their hash, common words included."""
        order = sorted(range(len(words)), key=words.__getitem__)
        self.words, self.counts, self.total, self.distinct = [words[i] for i in order], counts[order], total, distinct
        self.groups = ((np.cumsum(self.counts) - self.counts / 2) / max(self.counts.sum(), 1) * GROUPS).astype(np.int64)
        by_hash = group_of(np.array([code_of(word) for word in self.words], np.int64))
        masses = np.bincount(self.groups, self.counts, GROUPS) + hashed - np.bincount(by_hash, self.counts, GROUPS)
        masses = np.maximum(masses, 1e-6)
        # As many new words are to come as words were seen once.
        new = (once + 1) / (total + 2)
        self.unseen = float(np.log10(new))
        self.shares = np.log10(1 - new) - np.log10(masses)
        odds = np.log(masses).reshape(WIDTH, WIDTH)
        classes = np.log(masses.reshape(WIDTH, WIDTH).sum(axis=1))
        self.class_odds = (classes - classes.max()).astype(np.float32)
        self.group_odds = (odds - odds.max(axis=1, keepdims=True)).astype(np.float32)
        self.bits = min(MAX_BITS, max(MIN_BITS, (total // TOKENS_PER_WEIGHT).bit_length()))

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "numbers"}

    @cached_property
    def numbers(self) -> dict[bytes, int]:
        return {word: number for number, word in enumerate(self.words)}

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """The number of each common word, and a negative hash of others."""
        codes = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        rare = np.flatnonzero(codes < 0)
        codes[rare] = [code_of(words[i]) for i in rare.tolist()]
        return codes

    def groups_of(self, codes: np.ndarray) -> np.ndarray:
        groups = group_of(codes)
        common = codes >= 0
        groups[common] = self.groups[codes[common]]
        return groups


def code_of(word: bytes) -> int:
    """A negative number that stands for a word by its hash."""
    return ~(xxhash.xxh64_intdigest(word, HASH_SEED) & (1 << 63) - 1)


def group_of(codes: np.ndarray) -> np.ndarray:
    """The group of rare words, by the low bits of their hashes."""
    return ~codes & GROUPS - 1


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers with their bits well mixed."""
    numbers = (numbers ^ numbers >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (numbers ^ numbers >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)


def context_features(codes: np.ndarray) -> np.ndarray:
    """Hashes of the features before each word of a text: the last word, and the one before it.

    Before a text lie ends of others (its last token).
    """
    before = mixed(np.concatenate([np.repeat(codes[-1:], 2), codes[:-1]]).view(np.uint64))
    return np.stack([before[1:], before[:-1] * np.uint64(3)])


class Model:
    """A vocabulary and, for every hashed feature, a row of ``WIDTH`` weights and the number of its visits."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray | None = None, visits: np.ndarray | None = None) -> None:
        rows = (1 << vocabulary.bits) // WIDTH
        self.vocabulary = vocabulary
        self.weights = np.zeros((rows, WIDTH), np.float32) if weights is None else weights.astype(np.float32)
        self.visits = np.zeros(rows, np.float32) if visits is None else visits.copy()

    def chances(self, codes: np.ndarray, features: np.ndarray, learn: bool = False) -> np.ndarray:
        """Log probability of the group of every word after its context; ``learn`` then takes a gradient step."""
        classes, places = np.divmod(self.vocabulary.groups_of(codes), WIDTH)
        odds = np.repeat(self.vocabulary.class_odds[None], len(codes), axis=0)
        return (self._choice(odds, features, classes, learn)
                + self._choice(self.vocabulary.group_odds[classes], features + (classes + 1).astype(np.uint64), places, learn))

    def _choice(self, odds: np.ndarray, features: np.ndarray, chosen: np.ndarray, learn: bool) -> np.ndarray:
        """Log probability of what was chosen under a softmax over ``WIDTH`` outcomes."""
        shift = np.uint64(64 - self.vocabulary.bits + WIDTH.bit_length() - 1)
        rows = (mixed(features) >> shift).astype(np.int64)
        for row in rows:
            odds += self.weights.take(row, axis=0)
        np.clip(odds, -60, 60, out=odds)
        every = np.arange(len(chosen))
        found = odds[every, chosen]
        np.exp(odds, out=odds)
        total = odds.sum(axis=1)
        if learn:
            odds *= (-RATE / total)[:, None]
            odds[every, chosen] += RATE
            for row in rows:
                self._step(row, odds)
        return found - np.log(total)

    def _step(self, rows: np.ndarray, slopes: np.ndarray) -> None:
        """Add up the slopes of every feature and go that way, less far the more often it was visited."""
        order = np.argsort(rows)
        rows = rows[order]
        first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        times = np.diff(np.append(first, len(rows)))
        rows, several = rows[first], times > 1
        steps = slopes.take(order[first], axis=0)
        if several.any():
            together = times[several]
            steps[several] = np.add.reduceat(slopes.take(order[np.repeat(several, times)], axis=0), np.cumsum(together) - together, axis=0)
        visits = self.visits.take(rows) + times
        self.visits[rows] = visits
        steps /= np.sqrt(visits)[:, None]
        steps += self.weights.take(rows, axis=0)
        self.weights[rows] = steps

    def learn(self, texts: list[bytes]) -> None:
        """Gradient steps on the log likelihood of some texts."""
        codes = [self.vocabulary.look_up(tokens(text)) for text in texts]
        features = np.concatenate([context_features(found) for found in codes], axis=1)
        codes = np.concatenate(codes)
        for at in range(0, len(codes), STEP_TOKENS):
            self.chances(codes[at:at + STEP_TOKENS], features[:, at:at + STEP_TOKENS], learn=True)

    def score(self, texts: list[bytes]) -> Iterator[tuple[dict, dict[bytes, tuple[int, float]]]]:
        """For each text the sums as far as common words go, and its rare words, each with its
        number of occurrences and the log10 probability of its group, less the group's mass."""
        vocabulary, words = self.vocabulary, [tokens(text) for text in texts]
        codes = [vocabulary.look_up(found) for found in words]
        features = np.concatenate([context_features(found) for found in codes], axis=1)
        every = np.concatenate(codes)
        chances = np.concatenate([self.chances(every[at:at + STEP_TOKENS], features[:, at:at + STEP_TOKENS]) for at in range(0, len(every), STEP_TOKENS)])
        chances = chances / np.log(10) + vocabulary.shares[vocabulary.groups_of(every)]
        end = 0
        for text, found in zip(words, codes):
            start, end = end, end + len(text)
            known, rare = found >= 0, {}
            counts = vocabulary.counts[found[known]]
            for i in np.flatnonzero(~known).tolist():
                times, chance = rare.get(text[i], (0, 0.0))
                rare[text[i]] = times + 1, chance + float(chances[start + i])
            yield {
                "n_tokens": len(text), "n_known": len(counts), "base": float(np.log10(counts + 1).sum()),
                "score": float(chances[start:end][known].sum() + np.log10(counts).sum()),
            }, rare


def fit_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals over all words and groups of words, and the ``COMMON_WORDS`` most frequent words."""
    totals = counts.agg(F.sum("n").alias("total"), F.count("*").alias("distinct"), F.count_if(F.col("n") == 1).alias("once")).first()
    hashed = np.zeros(GROUPS)
    for row in counts.groupBy(F.xxhash64("word").bitwiseAND(F.lit(GROUPS - 1)).alias("group")).agg(F.sum("n").alias("n")).collect():
        hashed[row.group] = row.n
    rows = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    return Vocabulary(rows.column("word").to_pylist(), rows.column("n").to_numpy().astype(float), hashed,
                      totals["total"] or 0, totals["distinct"], totals["once"])


#: Features of a part by their place in it, with their visits and weights.
SHARED = "part int, rows binary, visits binary, weights binary"


def packed(part: int, rows: np.ndarray, visits: np.ndarray, weights: np.ndarray) -> dict[str, list]:
    """A row of ``SHARED``.  Half precision rounds weights far below what tasks differ by."""
    return {"part": pa.array([part], pa.int32()), "rows": pa.array([rows.astype(np.uint16).tobytes()], pa.binary()),
            "visits": pa.array([visits.astype(np.float32).tobytes()], pa.binary()), "weights": pa.array([weights.astype(np.float16).tobytes()], pa.binary())}


def unpacked(rows: bytes, visits: bytes, weights: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(rows, np.uint16).astype(np.int64), np.frombuffer(visits, np.float32), np.frombuffer(weights, np.float16).reshape(-1, WIDTH)


def fit_weights(texts: DataFrame, vocabulary: Vocabulary) -> Model:
    """Raise the likelihood of the texts by distributed gradient steps.

    Every round takes its share of the texts.  Its tasks start from the same weights,
    take steps over all tokens of their texts, and send the features that they met.
    The mean, weighted by visits, is where the next round starts.
    """
    context = texts.sparkSession.sparkContext
    words = context.broadcast(vocabulary)
    tasks = max(TRAINING_TASKS, vocabulary.total // TASK_TOKENS)
    model = Model(vocabulary)

    def mean(found: pa.Table) -> pa.Table:
        total, visits = np.zeros((PART, WIDTH), np.float32), np.zeros(PART, np.float32)
        for row in found.select(["rows", "visits", "weights"]).to_pylist():
            rows, times, weights = unpacked(**row)
            total[rows] += weights * times[:, None]
            visits[rows] += times
        met = np.flatnonzero(visits)
        return pa.table(packed(found.column("part")[0].as_py(), met, visits[met], total[met] / visits[met, None]))

    for turn in range(ROUNDS):
        start = context.broadcast((model.weights.astype(np.float16), model.visits) if turn else (None, None))

        def learn(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            mine = Model(words.value, *start.value)
            before = mine.visits.copy()
            for bunch in bunches(text.as_py() or b"" for batch in batches for text in batch.column(0)):
                mine.learn(bunch)
            visits = mine.visits - before
            for part in range(0, len(visits), PART):
                if len(rows := np.flatnonzero(visits[part:part + PART])):
                    yield pa.RecordBatch.from_pydict(packed(part, rows, visits[part + rows], mine.weights[part + rows]))

        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).coalesce(tasks)
        for row in share.mapInArrow(learn, SHARED).groupBy("part").applyInArrow(mean, SHARED).toLocalIterator():
            rows, visits, weights = unpacked(row.rows, row.visits, row.weights)
            model.weights[row.part + rows] = weights
            model.visits[row.part + rows] += visits
    return model


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fit a model to the documents where ``learn_from`` holds and score all of them.

    Returns per document its id, n_tokens, n_known (tokens that occur in the
    training texts), train_tokens, ``base_score`` (log10 probability of the text
    under add-one word frequencies) and ``score`` (that under the model).  Words
    never seen count as one word of their own in both.  Null and empty texts
    consist of their end alone; repeated documents give repeated rows; without
    training texts every word is unseen.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    training = docs.where(learn_from).select(text.alias("text"))
    counts = materialized(word_counts(training))
    vocabulary = fit_vocabulary(counts)
    shared = docs.sparkSession.sparkContext.broadcast(fit_weights(training, vocabulary))
    id_type = docs.schema[id_col].dataType

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums for each text and one for each of its rare words."""
        for batch in batches:
            sums, words, times, chances, origin = [], [], [], [], []
            scored = (result for bunch in bunches(text.as_py() for text in batch.column(2)) for result in shared.value.score(bunch))
            for row, ((found, rare), digest) in enumerate(zip(scored, batch.column(1).to_pylist())):
                # The sums take a key that no word has, spread over all partitions.
                sums += [found, *repeat(None, len(rare))]
                words += [b" %d" % digest, *rare]
                times += [0, *(n for n, _ in rare.values())]
                chances += [0.0, *(chance for _, chance in rare.values())]
                origin += repeat(row, len(rare) + 1)
            kept = batch.select([0, 1]).take(pa.array(origin, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(words, pa.binary()), pa.array(times, pa.int64()),
                                              pa.array(chances, pa.float64()), pa.array(sums, SUMS)],
                                             ["id", "digest", "word", "times", "chance", "sums"])

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"), text.alias("text")).mapInArrow(
        score, f"id {id_type.simpleString()}, digest bigint, word binary, times bigint, chance double, sums struct<n_tokens:bigint,n_known:bigint,base:double,score:double>")
    seen = F.col("n").isNotNull()
    # Which group a rare word is in matters only if it was seen: all unseen ones count as one.
    share = F.when(seen, F.col("chance") + F.col("times") * F.log10("n")).otherwise(F.col("times") * vocabulary.unseen)
    copies = F.count("sums")
    joined = rows.join(counts, "word", "left").groupBy("id", "digest").agg(
        copies.alias("copies"), (F.sum("sums.n_tokens") / copies).cast("bigint").alias("n_tokens"),
        ((F.sum("sums.n_known") + F.sum(F.when(seen, F.col("times")).otherwise(0))) / copies).cast("bigint").alias("n_known"),
        ((F.sum("sums.base") + F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1))) / copies).alias("base"),
        ((F.sum("sums.score") + F.sum(F.when(F.col("times") > 0, share).otherwise(0))) / copies).alias("score"))
    scale = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    # Equal rows were added up as one; they come back as often as they were.
    return joined.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(vocabulary.total).cast("bigint").alias("train_tokens"),
                         (F.col("base") - F.col("n_tokens") * scale).alias("base_score"), "score",
                         F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy")


def document_language_scores(spark: SparkSession, base: str) -> DataFrame:
    """Language-model scores of all documents, learned without a held-out seventh of them."""
    held_out = fold("doc_id", 7) == 2
    scored = score_texts(documents(spark, base), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
