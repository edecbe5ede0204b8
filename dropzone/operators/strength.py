"""Strength of players in a network of wins and losses."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from dropzone.session import checkpoint_root

#: Rounds whose results are combined into the start of the next ones.
ROUNDS = 8


def network_strength(wins: DataFrame, damping: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """Strength of everyone in ``wins`` (winner, loser, n), where beating the strong counts for more.

    Every player hands ``damping`` of their strength to those who beat them, in
    proportion to the number of wins; the rest, and all that unbeaten players
    hold, goes to everyone alike.  Strengths add up to 1.

    What everyone gets alike only scales the result.  So each player starts from
    1 and holds 1 and the shares handed on after every round, until a round changes
    nobody by more than ``tolerance`` (later rounds change about six times that at most);
    the total is divided out at the end.  Players without wins stay at 1 and take no
    part in the rounds.

    Plain rounds come only 15 % closer each.  After every ``ROUNDS`` the mixture of their
    results that the next round would change least is taken instead.

    Returns player, wins, losses, strength.
    """
    checkpoint_root(wins.sparkSession)
    lost = wins.groupBy(F.col("loser").alias("player")).agg(F.sum("n").alias("losses"))
    shares = wins.join(lost.withColumnRenamed("player", "loser"), "loser").select(
        "winner", "loser", "n", (F.col("n") / F.col("losses") * damping).alias("share")).repartition("loser").persist(StorageLevel.MEMORY_AND_DISK)

    try:
        totals = [_handed_on(shares, F.lit(1.0)).checkpoint()]
        while True:
            for _ in range(ROUNDS):
                reached = shares.join(totals[-1].withColumnRenamed("player", "loser"), "loser", "left")
                totals.append(_handed_on(reached, F.coalesce("total", F.lit(1.0))).checkpoint())
            start = _next_start(totals, tolerance)
            if start is None:
                break
            totals = [start]
        won = shares.groupBy(F.col("winner").alias("player")).agg(F.sum("n").alias("wins"))
        lost = shares.groupBy(F.col("loser").alias("player")).agg(F.sum("n").alias("losses"))
        players = won.join(lost, "player", "full").join(totals[-1], "player", "left").select(
            "player", F.coalesce("wins", F.lit(0)).alias("wins"), F.coalesce("losses", F.lit(0)).alias("losses"),
            F.coalesce("total", F.lit(1.0)).alias("total")).checkpoint()
    finally:
        shares.unpersist()
    everyone = players.agg(F.sum("total")).first()[0]
    return players.select("player", "wins", "losses", (F.col("total") / F.lit(everyone)).alias("strength"))


def _handed_on(shares: DataFrame, total: Column) -> DataFrame:
    """One round: what winners hold once losers have handed on their shares of ``total``."""
    return shares.groupBy(F.col("winner").alias("player")).agg((F.sum(F.col("share") * total) + 1).alias("total"))


def _next_start(totals: list[DataFrame], tolerance: float) -> DataFrame | None:
    """The mixture of what successive rounds gave that changes least, or None once the last round changed nothing much."""
    named = [total.withColumnRenamed("total", f"total_{i}") for i, total in enumerate(totals)]
    rounds = reduce(lambda a, b: a.join(b, "player"), named).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changes = [(F.col(f"total_{i + 1}") - F.col(f"total_{i}")) / F.col(f"total_{ROUNDS}") for i in range(ROUNDS)]
        change, *products = rounds.agg(F.max(F.abs(changes[-1])), *[F.sum(a * b) for a in changes for b in changes]).first()
        if not change or change <= tolerance:
            return None
        # The weights add up to 1 and give the sum of weighted changes its least square.
        square = np.array(products).reshape(ROUNDS, ROUNDS)
        weights = np.linalg.lstsq(square / square.max(), np.ones(ROUNDS), rcond=1e-12)[0]
        mixture = sum(F.col(f"total_{i + 1}") * weight for i, weight in enumerate((weights / weights.sum()).tolist()))
        return rounds.select("player", mixture.alias("total")).checkpoint()
    finally:
        rounds.unpersist()
