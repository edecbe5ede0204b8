"""Play styles and placement prediction from the stats shards."""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from dropzone.functions.measures import measure
from dropzone.operators import models as m
from dropzone.operators.histograms import count_by
from dropzone.session import checkpoint_root, fresh_folder
from dropzone.sources import stats as st
from dropzone.sources import tables

#: Setting that names a saved play-style model for the reports to use.
STYLE_MODEL_CONF = "dropzone.styles.model"

_log = logging.getLogger(__name__)


def _placement_rows(raw: DataFrame) -> DataFrame:
    """Rows with damage, survival time and placement all present and not negative."""
    df = raw.select(*[measure(c).alias(c) for c in m.PLACEMENT_FEATURES])
    return df.where(st.usable(df, m.PLACEMENT_FEATURES))


def placement_tiers(spark: SparkSession, base: str) -> DataFrame:
    """Team placements cut into tiers at approximate tertiles, with bounds and sizes."""
    raw = tables.match_player_stats(spark, base)
    df = raw.select(measure("team_placement").alias("p")).where(F.col("p") >= 0)
    return m.tier_report(df, "p", m.approx_tertiles(df, "p"))


def train_test_split_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Rows sent to the training and test sets by the 70/30 random split."""
    train, test = m.split_70_30(_placement_rows(tables.match_player_stats(spark, base)))
    return (train.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("split", F.lit("train"))
            .unionByName(test.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("split", F.lit("test")))
            .select("split", "n_rows"))


def survival_band_silhouette(spark: SparkSession, base: str) -> DataFrame:
    """How well ten-minute survival bands separate players on (damage, survival time)."""
    raw = tables.match_player_stats(spark, base)
    df = raw.select(measure("player_dmg").alias("player_dmg"),
                    measure("player_survive_time").alias("player_survive_time"))
    df = df.where(st.usable(df, ["player_dmg", "player_survive_time"]))
    from pyspark.ml.feature import VectorAssembler
    pts = VectorAssembler(inputCols=["player_dmg", "player_survive_time"], outputCol="features").transform(
        df.withColumn("band", F.floor(F.col("player_survive_time") / 600).cast("double")))
    pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = pts.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("band").alias("g")).first()
        score = m.silhouette(pts, prediction="band")
    finally:
        pts.unpersist()
    return spark.createDataFrame([(stats["n"], stats["g"], score)], "n_rows long, n_groups int, silhouette double")


def _labelled(raw: DataFrame, exact: bool) -> DataFrame:
    df = _placement_rows(raw)
    if exact:
        c1, c2 = m.exact_cut_points(df, "team_placement")
        return df.withColumn("label", m.three_tiers("team_placement", c1, c2).cast("double"))
    cuts = m.approx_tertiles(df, "team_placement")
    return df.withColumn("label", m.tier("team_placement", cuts).cast("double"))


def _exact_bayes_predictions(spark: SparkSession, base: str) -> DataFrame:
    df = _labelled(tables.match_player_stats(spark, base), exact=True)
    return df.withColumn("prediction", m.naive_bayes_tier(df, m.PLACEMENT_FEATURES))


def placement_naive_bayes_exact(spark: SparkSession, base: str) -> DataFrame:
    """Naive Bayes tier predictions against the true tiers, fitted and applied on all usable rows."""
    scored = _exact_bayes_predictions(spark, base)
    return count_by(scored.select(F.col("label").cast("int").alias("tier"),
                                  F.col("prediction").cast("int").alias("predicted_tier")),
                    ["tier", "predicted_tier"], "n_rows")


def placement_error_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and error measures of the exact naive Bayes predictions, both argument orders."""
    scored = _exact_bayes_predictions(spark, base).select("label", "prediction")
    sound = m.classification_metrics(scored, "label", "prediction")
    swapped = m.classification_metrics(scored, "prediction", "label").select(
        F.col("r2").alias("r2_swapped"), F.col("explained_variance").alias("explained_variance_swapped"),
        F.lit(1).alias("_one"))
    out = sound.withColumn("_one", F.lit(1)).join(swapped, "_one")
    return out.select(F.col("n").alias("n_rows"), "accuracy", "mse", "rmse", "mae", "r2", "explained_variance",
                      "r2_swapped", "explained_variance_swapped")


def _evaluate(raw: DataFrame, features: list[str], estimator: str, full: bool) -> DataFrame:
    counts = raw.select(*[measure(c).alias(c) for c in m.PLACEMENT_FEATURES]).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(st.usable(raw, m.PLACEMENT_FEATURES), 1)).alias("kept")).first()
    _log.info("placement %s: %d rows, %d dropped as incomplete", estimator, counts["rows"],
              counts["rows"] - counts["kept"])
    df = _labelled(raw, exact=False)
    train, test = m.split_70_30(df)
    if estimator == "bayes":
        scored = test.withColumn("prediction", m.naive_bayes_tier(train, features))
    else:
        scored = m.fit_placement_model(train, features).transform(test)
    metrics = m.classification_metrics(scored, "label", "prediction")
    n_train = train.agg(F.count(F.lit(1)).alias("n_train")).withColumn("_one", F.lit(1))
    out = metrics.withColumn("_one", F.lit(1)).join(n_train, "_one")
    cols = ["n_train", F.col("n").alias("n_test"), "accuracy"]
    if full:
        cols += ["mse", "rmse", "r2", "mae", "explained_variance"]
    return out.select(*cols)


def placement_logistic_eval(spark: SparkSession, base: str) -> DataFrame:
    """Elastic-net logistic regression of the tier on damage, survival time and placement (leaky, as first built)."""
    return _evaluate(tables.match_player_stats(spark, base), m.PLACEMENT_FEATURES, "logistic", full=True)


def placement_logistic_no_leak(spark: SparkSession, base: str) -> DataFrame:
    """Logistic regression of the tier on damage and survival time only."""
    return _evaluate(tables.match_player_stats(spark, base), m.NO_LEAK_FEATURES, "logistic", full=True)


def placement_naive_bayes_eval(spark: SparkSession, base: str, shard: str = "agg_shard_1.csv") -> DataFrame:
    """Naive Bayes on the first stats shard with damage, survival time and placement."""
    raw = tables.match_player_stats(spark, base).where(F.col("source_file") == shard)
    return _evaluate(raw, m.PLACEMENT_FEATURES, "bayes", full=False)


def placement_naive_bayes_no_leak(spark: SparkSession, base: str) -> DataFrame:
    """Naive Bayes of the tier on damage and survival time only, both shards."""
    return _evaluate(tables.match_player_stats(spark, base), m.NO_LEAK_FEATURES, "bayes", full=False)


def train_placement_model(raw: DataFrame, folder: str) -> None:
    """Fit the placement tier on damage and survival time; save the model and the tiers' cut points."""
    df = _placement_rows(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cuts = m.approx_tertiles(df, "team_placement")
        model = m.fit_tier_probabilities(df.withColumn("label", m.tier("team_placement", cuts).cast("double")), m.NO_LEAK_FEATURES)
    finally:
        df.unpersist()
    _save_placement_model(model, cuts, folder)


def _save_placement_model(model: PipelineModel, cuts: list[float], folder: str) -> None:
    model.save(os.path.join(folder, "model"))
    SparkSession.active().createDataFrame([(i + 1, cut) for i, cut in enumerate(cuts)], "tier int, lowest_placement double").write.parquet(
        os.path.join(folder, "tiers"))


def score_placements(raw: DataFrame, folder: str) -> DataFrame:
    """Tier probabilities of every stats row with damage and survival time, from a saved model."""
    rows = raw.select("match_id", "player_name", *[measure(c).alias(c) for c in m.NO_LEAK_FEATURES])
    scored = PipelineModel.load(os.path.join(folder, "model")).transform(rows.where(st.usable(rows, m.NO_LEAK_FEATURES)))
    return scored.select(*rows.columns, vector_to_array("probability").alias("probabilities"),
                         F.col("prediction").cast("int").alias("predicted_tier"))


def placement_batch_scoring(spark: SparkSession, base: str, train: str = "agg_shard_1.csv",
                            score: str = "agg_shard_2.csv") -> DataFrame:
    """Train the placement model on one stats shard, save it, and score the other with the saved model."""
    raw = tables.match_player_stats(spark, base)
    folder = fresh_folder(spark, "placement-model")
    train_placement_model(raw.where(F.col("source_file") == train), folder)
    return score_placements(raw.where(F.col("source_file") == score), folder)


def select_placement_model(raw: DataFrame, folder: str, folds: int = 3) -> DataFrame:
    """Compare placement models on the same folds of whole matches; train the best on all rows and save it.

    The saved folder can be used by :func:`score_placements`.  Returns one row per
    candidate and fold; ``chosen`` marks the one with the highest mean accuracy.
    """
    numbers = raw.select("match_id", *[measure(c).alias(c) for c in m.PLACEMENT_FEATURES])
    usable = numbers.where(st.usable(numbers, m.PLACEMENT_FEATURES))
    cuts = m.approx_tertiles(usable, "team_placement")
    rows = usable.select("player_dmg", "player_survive_time", m.tier("team_placement", cuts).cast("double").alias("label"),
                         (F.pmod(F.xxhash64("match_id"), F.lit(folds)) + 1).cast("int").alias("fold"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
        candidates = m.placement_candidates(m.NO_LEAK_FEATURES)

        def score(task: tuple[str, int]) -> tuple[str, int, int, int, float]:
            name, fold = task
            model = candidates[name].fit(rows.where(F.col("fold") != fold))
            hit = (F.col("prediction") == F.col("label")).cast("double")
            accuracy = model.transform(rows.where(F.col("fold") == fold)).agg(F.avg(hit)).first()[0]
            return name, fold, sum(sizes.values()) - sizes[fold], sizes[fold], accuracy

        # The fits are independent: submit them as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=4) as pool:
            scores = list(pool.map(score, [(name, fold) for name in candidates for fold in sorted(sizes)]))
        total = {name: sum(s[4] for s in scores if s[0] == name) for name in candidates}
        chosen = min(candidates, key=lambda name: (-total[name], name))
        if scores:
            _save_placement_model(candidates[chosen].fit(rows), cuts, folder)
    finally:
        rows.unpersist()
    return raw.sparkSession.createDataFrame(
        [(*s, s[0] == chosen) for s in scores], "candidate string, fold int, n_train bigint, n_test bigint, accuracy double, chosen boolean")


def placement_model_selection(spark: SparkSession, base: str) -> DataFrame:
    """Five placement models compared by cross-validation; the best is trained on all rows and kept."""
    return select_placement_model(tables.match_player_stats(spark, base), fresh_folder(spark, "placement-selection"))


SURVIVAL_FACTORS = ["party_size", "player_assists", "player_dist_ride", "player_dist_walk", "player_dmg", "player_kills"]


def survival_drivers(spark: SparkSession, base: str) -> DataFrame:
    """What lengthens survival: the factor by which each measure, one deviation higher, stretches a player's time.

    Winners are still alive when the match ends, so their time counts as a lower bound.
    """
    raw = tables.match_player_stats(spark, base).select(
        *[measure(c).alias(c) for c in (*SURVIVAL_FACTORS, "player_survive_time", "team_placement")])
    rows = raw.where(st.usable(raw, raw.columns) & (F.col("player_survive_time") > 0))
    died = F.when(F.col("team_placement") == 1, 0.0).otherwise(1.0)
    factors, n = m.survival_factors(rows.withColumn("died", died), SURVIVAL_FACTORS, "player_survive_time", "died")
    return spark.createDataFrame([(name, value, n) for name, value in factors.items()], "measure string, time_factor double, n_rows bigint")


def teams_alive(spark: SparkSession, base: str, after_s: float = 600.0) -> DataFrame:
    """Teams with a living member at a moment of the match, with what is known of them by then, and whether they won."""
    log = tables.kill_log(spark, base)
    members = st.distinct_rows(tables.match_player_stats(spark, base)).select(
        "match_id", measure("team_id").alias("team_id"), "player_name", (measure("player_survive_time") >= after_s).alias("alive"),
        (measure("team_placement") == 1).alias("first")).where("team_id IS NOT NULL")
    teams = members.join(log.select("match_id").distinct(), "match_id", "left_semi").groupBy("match_id", "team_id").agg(
        F.count_if("alive").alias("members_alive"), F.coalesce(F.bool_or("first"), F.lit(False)).alias("won")).where("members_alive > 0")
    early = log.where((F.col("time") <= after_s) & F.col("killer_name").isNotNull()).select(
        "match_id", F.col("killer_name").alias("player_name"), "event_id")
    kills = early.join(members.select("match_id", "player_name", "team_id").distinct(), ["match_id", "player_name"]).groupBy(
        "match_id", "team_id").agg(F.countDistinct("event_id").alias("kills_so_far"))
    return teams.join(kills, ["match_id", "team_id"], "left").select(
        "match_id", "team_id", "members_alive", F.count("*").over(Window.partitionBy("match_id")).alias("teams_alive"),
        F.coalesce("kills_so_far", F.lit(0)).alias("kills_so_far"), "won")


def win_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Each surviving team's chance to win, ten minutes into the match, from what was known by then.

    Three matches in ten are held out from the fit.  The chances of a match's teams add
    up to 1; without matches to learn from they are equal.
    """
    checkpoint_root(spark)
    teams = teams_alive(spark, base).withColumn("held_out", F.pmod(F.xxhash64("match_id"), F.lit(10)) >= 7).checkpoint()
    known = ["members_alive", "teams_alive", "kills_so_far"]
    train = teams.where("NOT held_out").withColumn("label", F.col("won").cast("double"))
    if train.select("label").distinct().count() == 2:
        scored = m.fit_binary(train, known).transform(teams).withColumn("odds", vector_to_array("probability")[1])
    else:
        scored = teams.withColumn("odds", F.lit(1.0))
    return scored.select("match_id", "team_id", *known, "won", "held_out",
                         (F.col("odds") / F.sum("odds").over(Window.partitionBy("match_id"))).alias("win_probability"))


# ------------------------------------------------------------------ play styles


def _style_rows(raw: DataFrame) -> DataFrame:
    """Stats rows with their features as numbers, parsed once and stored for the passes of fit and report."""
    df = raw.select("match_id", "player_name", st.mode_key().alias("match_mode"),
                    *[measure(c).alias(c) for c in st.STYLE_FEATURES])
    checkpoint_root(raw.sparkSession)
    return df.withColumn("_usable", st.usable(df, st.STYLE_FEATURES)).checkpoint()


def train_play_styles(raw: DataFrame, k: int = 4) -> PipelineModel:
    """Fit the play-style model on all usable stats rows; save it to share one fit between reports."""
    return _fit_style_rows(_style_rows(raw), k)


def _fit_style_rows(rows: DataFrame, k: int) -> PipelineModel:
    kept = rows.where("_usable").select(st.STYLE_FEATURES)
    _, indexer = m.style_features(kept, st.STYLE_FEATURES)
    cached = indexer.transform(m.spread(kept)).select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return PipelineModel([*indexer.stages, m.fit_styles(cached, k=k)])
    finally:
        cached.unpersist()


def fit_play_styles(spark: SparkSession, base: str, k: int = 4):
    """Usable rows with their play style, as (scored rows, numbered-cluster column, all rows).

    The session setting ``dropzone.styles.model`` can name the folder of a saved
    model (:func:`train_play_styles`), which is then used instead of a new fit.
    """
    rows = _style_rows(tables.match_player_stats(spark, base))
    saved = spark.conf.get(STYLE_MODEL_CONF, None)
    model = PipelineModel.load(saved) if saved else _fit_style_rows(rows, k)
    return model.transform(rows.where("_usable").drop("_usable")), m.numbered_clusters(model.stages[-1]), rows


def play_style_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Four play styles from k-means on nine raw stats: centres, sizes, silhouette, dropped rows."""
    scored, cluster, rows = fit_play_styles(spark, base)
    n_dropped = rows.where(~F.col("_usable")).count()
    # Silhouette and centres both read the scored rows: keep them for the two passes.
    kept = scored.select("features", "prediction", cluster.alias("cluster")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        score = m.silhouette(kept)
        # Centres are the exact means of the recoded features of each style's rows.
        unpacked = m.feature_columns(kept, st.STYLE_FEATURES)
        centres = unpacked.groupBy("cluster").agg(
            *[F.avg(c).alias(c) for c in st.STYLE_FEATURES], F.count(F.lit(1)).alias("n_players"))
        out = centres.select("cluster", *st.STYLE_FEATURES, "n_players",
                             F.lit(score).cast("double").alias("silhouette"),
                             F.lit(n_dropped).cast("long").alias("n_dropped"))
        # One row per style: small enough to hold as a local table once computed.
        return spark.createDataFrame(out.collect(), out.schema)
    finally:
        kept.unpersist()


def play_style_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Every usable player-match row labelled with its play style (1 to 4)."""
    scored, cluster, _ = fit_play_styles(spark, base)
    return scored.select("match_id", "player_name", "match_mode", *st.STYLE_FEATURES, cluster.alias("cluster"))


def play_style_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Each play style by its mix of match modes and party sizes and its mean placement."""
    scored, cluster, _ = fit_play_styles(spark, base)
    df = scored.select(cluster.alias("cluster"), "match_mode",
                       F.col("party_size").cast("string").alias("party_size"), "team_placement")
    sizes = df.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_players"),
                                      F.avg("team_placement").alias("mean_placement"))
    mix = df.select("cluster", F.explode(F.array(
        F.struct(F.lit("match_mode").alias("dimension"), F.col("match_mode").alias("value")),
        F.struct(F.lit("party_size").alias("dimension"), F.col("party_size").alias("value")),
    )).alias("d")).select("cluster", "d.*")
    counts = count_by(mix, ["cluster", "dimension", "value"], "n_rows")
    out = counts.join(sizes, "cluster")
    return out.select("cluster", "n_players", "mean_placement", "dimension", "value", "n_rows",
                      (F.col("n_rows") / F.col("n_players")).alias("share"))


def play_style_elbow(spark: SparkSession, base: str, ks: range = range(2, 9)) -> DataFrame:
    """Within-cluster sum of squared distances of the play-style k-means for each k."""
    kept = _style_rows(tables.match_player_stats(spark, base)).where("_usable").select(st.STYLE_FEATURES)
    _, indexer = m.style_features(kept, st.STYLE_FEATURES)
    featured = indexer.transform(m.spread(kept)).select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        from pyspark.ml.clustering import KMeans

        def cost(k):
            return k, float(KMeans(k=k, seed=1, featuresCol="features", solver="block").fit(featured).summary.trainingCost)

        # The fits are independent: submit them as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=4) as pool:
            costs = list(pool.map(cost, ks))
    finally:
        featured.unpersist()
    return spark.createDataFrame(costs, "k int, within_cost double")
