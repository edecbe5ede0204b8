"""Model operators: placement tiers, splits, classifiers, k-means and evaluation.

Fitting uses Spark MLlib estimators (distributed gradient / sufficient
statistics aggregation); only model-sized state -- cut points, centres,
coefficients -- ever reaches the driver.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

PLACEMENT_FEATURES = ["player_dmg", "player_survive_time", "team_placement"]
NO_LEAK_FEATURES = ["player_dmg", "player_survive_time"]
ROWS_PER_PARTITION = 500_000
LEAST_PARTITIONS = 8

#: K-means passes over all rows before those near the borders are looked at alone.
WHOLE_PASSES = 10
#: How far a centre may move before the rows are parted anew, in lengths of its last step.
REACH = 32
#: Rows near the borders that one task of a later pass reads: with fewer, starting the task takes longer than its work.
OPEN_ROWS_PER_TASK = 250_000

_log = logging.getLogger(__name__)


def approx_tertiles(df: DataFrame, col: str, relative_error: float = 0.001) -> list[float]:
    """Cut points at the 1/3 and 2/3 quantiles (rank error ``relative_error * N``), equal cuts merged."""
    row = df.agg(F.percentile_approx(col, [1.0 / 3, 2.0 / 3], int(round(1 / relative_error))).alias("q")).first()
    if row["q"] is None:
        return []
    return sorted(set(row["q"]))


def exact_cut_points(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    """Smallest values with at least 1/3 and 2/3 of the rows at or below them.

    ``percentile_disc`` keeps a value-to-count map per task, so its memory
    grows with distinct values (placements are small integers), not rows.
    """
    row = df.agg(F.expr(f"percentile_disc(1.0D/3) WITHIN GROUP (ORDER BY {col})").alias("c1"),
                 F.expr(f"percentile_disc(2.0D/3) WITHIN GROUP (ORDER BY {col})").alias("c2")).first()
    return row["c1"], row["c2"]


def exact_tertiles(df: DataFrame, col: str) -> list[float]:
    """The exact cut points with equal cuts merged."""
    c1, c2 = exact_cut_points(df, col)
    return [] if c1 is None else sorted({c1, c2})


def three_tiers(value: Column | str, c1: float, c2: float) -> Column:
    """Tier 0 below ``c1``, 1 below ``c2``, 2 from ``c2`` up (kept literal when the cuts coincide)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v < F.lit(c1), 0).when(v < F.lit(c2), 1).otherwise(2).cast("int")


def tier(value: Column | str, cuts: list[float]) -> Column:
    """Tier of a value: the number of cut points at or below it (a value at a cut goes up)."""
    v = F.col(value) if isinstance(value, str) else value
    expr = F.lit(0)
    for c in cuts:
        expr = expr + F.when(v >= F.lit(c), 1).otherwise(0)
    return expr.cast("int")


def tier_report(df: DataFrame, col: str, cuts: list[float]) -> DataFrame:
    """One row per tier with its bounds and row count (tiers without rows report 0)."""
    counts = df.groupBy(tier(col, cuts).alias("tier")).agg(F.count(F.lit(1)).alias("n_rows"))
    bounds = [(i, cuts[i - 1] if i > 0 else None, cuts[i] if i < len(cuts) else None) for i in range(len(cuts) + 1)]
    spark = df.sparkSession
    tiers = spark.createDataFrame(bounds, "tier int, lower double, upper double")
    return tiers.join(counts, "tier", "left").select("tier", "lower", "upper",
                                                      F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def split_70_30(df: DataFrame, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Random train/test split, each row independently to train with probability 0.7.

    ``randomSplit`` samples both halves from the same seeded stream over
    a deterministic per-partition order, so the halves are disjoint and
    complete even when a lost partition is recomputed.
    """
    train, test = df.randomSplit([0.7, 0.3], seed=seed)
    return train, test


def classification_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy and regression-style errors of tier predictions, in one aggregation.

    mse, rmse, mae; r2 = 1 - mse / var_pop(label) (null when the label is
    constant); explained variance = mean (prediction - mean label)^2.
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(y == p, 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg((y - p) * (y - p)).alias("mse"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.var_pop(y).alias("var_y"), F.avg(y).alias("mean_y"),
        F.avg(p).alias("mean_p"), F.avg(p * p).alias("mean_p2"))
    ev = F.col("mean_p2") - 2 * F.col("mean_y") * F.col("mean_p") + F.col("mean_y") * F.col("mean_y")
    return agg.select(
        "n", "accuracy", "mse", F.sqrt("mse").alias("rmse"), "mae",
        F.when(F.col("var_y") > 0, 1 - F.col("mse") / F.col("var_y")).alias("r2"),
        F.greatest(ev, F.lit(0.0)).alias("explained_variance"))


def fit_placement_model(train: DataFrame, features: list[str]):
    """Fit assembler -> categorical indexer -> logistic regression on ``train`` (label column ``label``)."""
    assembler = VectorAssembler(inputCols=features, outputCol="rawFeatures")
    indexer = VectorIndexer(inputCol="rawFeatures", outputCol="features", maxCategories=4, handleInvalid="keep")
    clf = LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8, family="multinomial",
                             featuresCol="features", labelCol="label")
    train = spread(train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=[assembler, indexer, clf]).fit(train)
    finally:
        train.unpersist()


def fit_tier_probabilities(train: DataFrame, features: list[str]):
    """Fit a logistic regression of the tier (column ``label``) on the features as they are."""
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    clf = LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8, family="multinomial")
    return Pipeline(stages=[assembler, clf]).fit(train)


def placement_candidates(features: list[str]) -> dict[str, Pipeline]:
    """Models to choose from for the tier (column ``label``), by name."""
    logistic = {f"logistic_{reg}": LogisticRegression(maxIter=10, regParam=reg, elasticNetParam=0.8, family="multinomial")
                for reg in (0.3, 0.03, 0.003)}
    models = {**logistic, "naive_bayes": NaiveBayes(smoothing=1.0), "trees": RandomForestClassifier(numTrees=20, maxDepth=6, seed=1)}
    return {name: Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), model]) for name, model in models.items()}


def fit_binary(train: DataFrame, features: list[str]):
    """Fit a lightly regularised logistic regression of ``label`` (0 or 1) on the features."""
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    return Pipeline(stages=[assembler, LogisticRegression(regParam=0.001)]).fit(train)


def survival_factors(rows: DataFrame, features: list[str], time: str, died: str) -> tuple[dict[str, float], int]:
    """How much longer rows last per standard deviation of each feature (Weibull accelerated failure times), and their number.

    ``died`` is 1 where ``time`` is the whole lifetime and 0 where it is a lower bound.
    Features that do not vary have the factor 1; without rows there are no factors.
    """
    rows = spread(rows.select(*features, time, died)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = rows.agg(F.count("*").alias("n"), *[F.stddev_pop(c).alias(c) for c in features]).first()
        if not stats["n"]:
            return {}, 0
        varied = [c for c in features if stats[c]]
        scaled = rows.select(time, died, *[(F.col(c) / stats[c]).alias(c) for c in varied])
        model = Pipeline(stages=[VectorAssembler(inputCols=varied, outputCol="features"),
                                 AFTSurvivalRegression(labelCol=time, censorCol=died)]).fit(scaled).stages[-1]
        effects = dict(zip(varied, model.coefficients.toArray().tolist()))
        return {c: math.exp(effects.get(c, 0.0)) for c in features}, stats["n"]
    finally:
        rows.unpersist()


def naive_bayes_tier(train: DataFrame, features: list[str], tiers: int = 3) -> Column:
    """Multinomial naive Bayes fitted on ``train`` (label column ``label``), as the predicted tier of a row.

    One aggregation gives the rows and the feature sums per tier; add-one
    smoothing covers tiers without rows, so every tier keeps its number.
    Features enter as they are.  Ties go to the lower tier.
    """
    sums = {int(row["label"]): row for row in train.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f) for f in features]).collect()}
    total = sum(row["n"] for row in sums.values())
    scores = []
    for tier_number in range(tiers):
        row = sums.get(tier_number)
        weights = [(row[f] if row else 0.0) + 1.0 for f in features]
        score = F.lit(math.log(((row["n"] if row else 0) + 1) / (total + tiers)))
        for name, weight in zip(features, weights):
            score = score + F.col(name) * math.log(weight / sum(weights))
        scores.append(score)
    best = F.greatest(*scores)
    predicted = F.lit(tiers - 1)
    for tier_number in reversed(range(tiers - 1)):
        predicted = F.when(scores[tier_number] == best, tier_number).otherwise(predicted)
    return predicted.cast("double")


def index_strings(df: DataFrame, columns: list[str], suffix: str = "_index"):
    """Category indexes for model pipelines: most frequent value 0, ties alphabetical.

    Returns the indexed DataFrame and the fitted ``StringIndexerModel`` (its
    labels are the only state gathered on the driver).  Null values are kept
    and indexed after all labels.
    """
    from pyspark.ml.feature import StringIndexer

    indexer = StringIndexer(inputCols=columns, outputCols=[c + suffix for c in columns],
                            stringOrderType="frequencyDesc", handleInvalid="keep")
    model = indexer.fit(df)
    return model.transform(df), model


def style_features(df: DataFrame, features: list[str]) -> tuple[DataFrame, object]:
    """Assemble the style features and recode those with at most 4 values to their rank."""
    assembler = VectorAssembler(inputCols=features, outputCol="rawFeatures")
    indexer = VectorIndexer(inputCol="rawFeatures", outputCol="features", maxCategories=4, handleInvalid="keep")
    model = Pipeline(stages=[assembler, indexer]).fit(df)
    return model.transform(df), model


def fit_styles(featured: DataFrame, k: int = 4, seed: int = 1, max_iter: int = 1000, tol: float = 1e-9):
    """K-means run to a fixed point: stops once no centre moves by more than ``tol``.

    A tolerance far below the feature resolution means the assignment no
    longer changes, so every row sits at its nearest centre and each centre is
    the mean of its rows.  (A tolerance of exactly zero could spin on
    last-bit differences of sums combined in a different order.)

    The more rows there are, the more passes this takes.  The first ``WHOLE_PASSES`` go over all rows, held as
    blocks of numbers; the later ones read only the rows that can still change their style (:func:`settled_centres`).
    """
    km = KMeans(k=k, seed=seed, maxIter=min(max_iter, WHOLE_PASSES), tol=tol, featuresCol="features", predictionCol="prediction",
                solver="block")
    model = km.fit(featured)
    if model.summary.numIter < WHOLE_PASSES:
        return model
    centres = settled_centres(featured, np.array(model.clusterCenters()), max_iter - WHOLE_PASSES, tol)
    # Fitted to the centres alone, each of them is a cluster; every starting step finds at least one more.
    points = featured.sparkSession.createDataFrame([(Vectors.dense(c),) for c in centres], ["features"])
    return km.copy({km.initSteps: len(centres), km.maxIter: 1}).fit(points)


def settled_centres(featured: DataFrame, centres: np.ndarray, max_iter: int, tol: float) -> np.ndarray:
    """The centres after as many more k-means passes as it takes until none moves by more than ``tol``.

    While every centre stays within its ``reach`` of where it started, a row that is nearest to one centre by
    more than the two reaches together keeps its style.  Such rows count by their sums, taken once, and the
    passes read the others alone.  The rows are parted anew when a centre gets out of reach, or when the
    passes have read as many rows as that costs: by then the centres move less, and fewer rows stay open.
    """
    rows = _number_blocks(featured).persist(StorageLevel.MEMORY_AND_DISK)
    near, moving, settled, start, reach, n_read = None, rows, 0.0, centres, np.zeros(len(centres)), 0.0
    try:
        for _ in range(max_iter):
            read = _style_sums(moving, centres)
            sums = settled + read
            sizes = sums[:, :1]
            means = np.where(sizes > 0, sums[:, 1:] / np.maximum(sizes, 1), centres)
            steps = np.linalg.norm(means - centres, axis=1)
            centres = means
            if steps.max() <= tol:
                return centres
            n_read += read[:, 0].sum()
            if (np.linalg.norm(centres - start, axis=1) > reach).any() or n_read > 2 * sizes.sum():
                if near is not None:
                    near.unpersist()
                # A centre at rest may be moved by its neighbours' rows: it gets some reach as well.
                start, reach, n_read = centres, REACH * np.maximum(steps, steps.max() / 100), 0.0
                settled = _style_sums(rows, start, reach)
                near = _open_rows(rows, start, reach).persist(StorageLevel.MEMORY_AND_DISK)
                near.count()  # Picked by as many tasks as there are partitions, then read by fewer.
                n_open = sizes.sum() - settled[:, 0].sum()
                moving = near.coalesce(max(1, math.ceil(n_open / OPEN_ROWS_PER_TASK)))
        _log.warning("k-means with %d clusters had not settled after %d more passes", len(centres), max_iter)
        return centres
    finally:
        rows.unpersist()
        if near is not None:
            near.unpersist()


def _number_blocks(featured: DataFrame) -> DataFrame:
    """The feature vectors as blocks of many rows, each one binary value: a pass then unpacks no single row."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"block": [batch.column(0).flatten().to_numpy().tobytes()]})

    return featured.select(vector_to_array("features")).mapInArrow(pack, "block binary")


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """The rows of each block as a matrix."""
    for batch in batches:
        for block in batch.column(0):
            yield np.frombuffer(block.as_buffer()).reshape(-1, width)


def _scores(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per centre and row, half their squared distance less half the row's squared length: the nearest has the least."""
    return np.square(centres).sum(axis=1, keepdims=True) / 2 - centres @ x.T


def _stays(x: np.ndarray, centres: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Whether each row keeps its nearest centre while the centres keep within their reach."""
    distances = np.sqrt(np.maximum(2 * _scores(x, centres) + np.square(x) @ np.ones(x.shape[1]), 0))
    style, each = distances.argmin(axis=0), np.arange(len(x))
    furthest = distances[style, each] + reach[style]
    distances -= reach[:, None]
    distances[style, each] = np.inf
    return distances.min(axis=0) > furthest


def _style_sums(rows: DataFrame, centres: np.ndarray, reach: np.ndarray | None = None) -> np.ndarray:
    """Per centre, the number of its rows and the sums of their features; with ``reach``, only of rows that stay."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centres), centres.shape[1] + 1))
        for x in _matrices(batches, centres.shape[1]):
            if reach is not None:
                x = x[_stays(x, centres, reach)]
            own = (_scores(x, centres).argmin(axis=0) == np.arange(len(centres))[:, None]).astype(float)
            sums[:, 0] += own.sum(axis=1)
            sums[:, 1:] += own @ x
        yield pa.record_batch({"sums": [sums.ravel()]})

    # One small row per partition, added in their order, so that equal passes give equal sums to the last digit.
    parts = rows.mapInArrow(add, "sums array<double>").collect()
    return np.array([part["sums"] for part in parts]).sum(axis=0).reshape(len(centres), -1)


def _open_rows(rows: DataFrame, centres: np.ndarray, reach: np.ndarray) -> DataFrame:
    """The rows that may get another nearest centre while the centres keep within their reach."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in _matrices(batches, centres.shape[1]):
            yield pa.record_batch({"block": [x[~_stays(x, centres, reach)].tobytes()]})

    return rows.mapInArrow(pick, rows.schema)


def spread(df: DataFrame) -> DataFrame:
    """Lay the rows of an iterative fit out by their content alone.

    K-means picks its first centres partition by partition, so a layout that
    followed the input files or the cores at hand would give other styles on
    another cluster.  Rows are dealt by a hash of their values to one partition
    per ``ROWS_PER_PARTITION`` rows, ``LEAST_PARTITIONS`` at least, and sorted.
    """
    partitions = max(LEAST_PARTITIONS, math.ceil(df.count() / ROWS_PER_PARTITION))
    return df.repartition(partitions, *df.columns).sortWithinPartitions(*df.columns)


def numbered_clusters(model, prediction: str = "prediction") -> Column:
    """Cluster number from 1 in ascending order of the centres (compared coordinate by coordinate)."""
    centres = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    order = sorted(range(len(centres)), key=lambda i: centres[i])
    mapping = F.create_map(*[x for rank, i in enumerate(order) for x in (F.lit(i), F.lit(rank + 1))])
    return mapping[F.col(prediction)].cast("int")


def silhouette(df: DataFrame, features: str = "features", prediction: str = "prediction") -> float | None:
    """Mean silhouette with squared Euclidean distance; None with fewer than two groups."""
    n_groups = df.select(prediction).distinct().limit(2).count()
    if n_groups < 2:
        return None
    ev = ClusteringEvaluator(featuresCol=features, predictionCol=prediction, metricName="silhouette",
                             distanceMeasure="squaredEuclidean")
    return float(ev.evaluate(df))


def feature_columns(df: DataFrame, names: list[str], vector: str = "features") -> DataFrame:
    """Unpack a feature vector into named double columns."""
    arr = vector_to_array(F.col(vector))
    return df.select("*", *[arr[i].alias(n) for i, n in enumerate(names)])
