"""Quality filtering by weak supervision instead of all-must-pass rules.

Every rule votes for or against a document or abstains.  Expectation
maximisation over how often each combination of votes occurs estimates how
reliable every rule is, without labels, and gives each combination a posterior
probability of good quality.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.llm.columns import documents, materialized, text_function
from dropzone.llm.wording import SYMBOLS, code_points, repeated_lines, repeated_words, word_hashes

FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_non_letters")
FIGURE_TYPE = pa.struct([(name, pa.int64()) for name in FIGURES])
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Rule: (measure, votes against above, votes for up to).  Otherwise it abstains.  Most rules know one kind of
#: fault, and its absence says little, so only those on symbols and letters also vote in favour.
RULES = {
    "symbols per word": ("n_symbols / n_words", 0.1, 0.01),
    "characters but letters": ("n_non_letters / word_chars", 0.12, 0.06),
    "long words": ("word_chars / n_words", 10.0, None),
    "short words": ("n_words / word_chars", 0.4, None),
    "repeated words": ("n_repeat_words / n_words", 0.2, None),
    "repeated lines": ("n_dup_lines / n_lines", 0.3, None),
    "upper-case letters": ("n_upper / word_chars", 0.3, None),
}
#: Shares of votes against, abstentions and votes for, in bad and in good texts, before any text is seen.
PRIOR_VOTES = ((0.2, 0.4, 0.4), (0.02, 0.49, 0.49))
PRIOR_SHARE = 0.01
MAX_STEPS = 500


def figures(text: bytes) -> dict[str, int]:
    """The counts that the rules look at; words are runs of anything but ASCII white space."""
    words = text.split()
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    characters = code_points(b"".join(words))
    letters = counts[65:91].sum() + counts[97:123].sum() + counts[192:].sum()  # any character beyond ASCII counts as one
    return {
        "n_words": len(words), "word_chars": characters, "n_symbols": int(counts[list(SYMBOLS)].sum()),
        "n_dup_lines": repeated_lines(text), "n_repeat_words": repeated_words(word_hashes(words)),
        "n_lines": text.count(b"\n") + 1, "n_upper": int(counts[65:91].sum()),
        "n_non_letters": int(characters - letters),
    }


def votes() -> Column:
    """One vote per rule: 1 for good quality, -1 against it, 0 where the rule abstains or has nothing to measure."""
    def vote(measure: str, against: float, in_favour: float | None) -> Column:
        value = F.try_divide(*[F.col(name) for name in measure.split(" / ")])
        return F.when(value > against, -1).when(value <= F.lit(in_favour), 1).otherwise(0)

    return F.array(*[vote(*rule) for rule in RULES.values()])


def posteriors(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability of good quality for each combination of votes, by expectation maximisation.

    ``patterns`` has a row per combination and a column per rule; ``counts`` says
    how many documents have it.  Rules are taken as independent given the
    quality, each with its own chance of every vote in good and in bad texts.
    Without labels, "good" would be free to turn into any other division of the
    texts, such as their language.  So each step adds ``PRIOR_SHARE`` of the
    corpus in imagined documents that vote as ``PRIOR_VOTES`` says: good texts
    are rarely voted against.
    """
    given = np.stack([patterns == vote for vote in (-1, 0, 1)], axis=2).astype(float)
    imagined = np.array(PRIOR_VOTES)[:, None, :] * max(1.0, counts.sum() * PRIOR_SHARE)
    good = np.where((patterns < 0).any(axis=1), 0.1, 0.9)
    for _ in range(MAX_STEPS):
        weights = np.stack([counts * (1 - good), counts * good])
        votes_cast = np.einsum("cp,prv->crv", weights, given) + imagined
        shares = votes_cast / votes_cast.sum(axis=2, keepdims=True)
        prior = (weights.sum(axis=1) + 1) / (weights.sum() + 2)
        likelihood = np.log(prior)[:, None] + np.einsum("prv,crv->cp", given, np.log(shares))
        before, good = good, 1 / (1 + np.exp(np.clip(likelihood[0] - likelihood[1], -700, 700)))
        if np.abs(good - before).max(initial=0) < 1e-9:
            break
    return good


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per document: its id, the counts of ``FIGURES``, ``base_failed``, ``posterior`` and ``kept``.

    Texts under ``MIN_WORDS`` words, null and empty ones included, and texts of
    which more than half are repeated words fail outright.  Of the others those
    are kept whose ``posterior`` quality reaches ``threshold``.  All of these take
    part in the estimate, as counts of at most 3**7 combinations of votes.
    Repeated documents give repeated rows; other columns are ignored.
    """
    measure = text_function(figures, "struct<" + ",".join(f"{name}:bigint" for name in FIGURES) + ">", FIGURE_TYPE)
    measured = materialized(docs.select(F.col(id_col).alias("id"), measure(F.col(text_col)).alias("figures")).select("id", "figures.*"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    voted = measured.withColumn("votes", votes())
    found = voted.where(~failed).groupBy("votes").count().collect()
    quality = posteriors(np.array([row.votes for row in found]).reshape(-1, len(RULES)), np.array([row["count"] for row in found], float))
    table = docs.sparkSession.createDataFrame([(row.votes, float(q)) for row, q in zip(found, quality)], "votes array<int>, posterior double")
    return (voted.join(F.broadcast(table), "votes", "left")
            .select(F.col("id").alias(id_col), *FIGURES, failed.alias("base_failed"), "posterior",
                    (~failed & F.coalesce(F.col("posterior") >= threshold, F.lit(False))).alias("kept")))


def document_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Word figures, outright failures and the weakly supervised verdict for every document."""
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = judge(documents(spark, base))
    return judged.select(*first, *[c for c in judged.columns if c not in first])
