"""Statistics and models over the fact file: sketches, exact medians, regression, clustering.

Everything is an aggregation that Spark combines map-side; the driver only sees
results whose size is fixed by the question (a 7x7 normal-equation system, eight
cluster centers), never rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayline.functions.measures import is_value, value_or_null
from delayline.operators.facts import strip_space
from delayline.schema import WEATHER_COLUMNS

#: Rows that one task holds while a model is fitted.
FITTED_ROWS = 500_000


def approx_delay_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile delay per stored incident label.

    ``percentile_approx`` keeps a mergeable quantile summary per group and task;
    with accuracy ``a`` the rank error is at most ``n / a``.
    """
    v = value_or_null("delay")
    return (facts.groupBy("incident")
            .agg(F.count(v).alias("n_delay"),
                 F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy).alias("q"))
            .where(F.col("n_delay") > 0)
            .select("incident", "n_delay", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_distinct_vehicles_daily(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Incidents and an approximate count of distinct vehicles per day (HyperLogLog++)."""
    t = F.col("timestamp")
    return (facts.where(t.isNotNull())
            .groupBy(F.to_date(t).alias("day"))
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.approx_count_distinct("vehicle", rsd).alias("approx_vehicles")))


def approx_heavy_vehicles(facts: DataFrame, share: float = 0.01) -> DataFrame:
    """Vehicles (not NULL, not 0) with at least ``share`` of all such incidents.

    Counts per vehicle are exact partial aggregates (one row per vehicle and task
    reach the shuffle), which is tighter than any sketch bound; N is one scalar.
    """
    known = facts.where(F.col("vehicle").isNotNull() & (F.col("vehicle") != 0))
    counts = known.groupBy("vehicle").agg(F.count(F.lit(1)).alias("est_incidents"))
    total = counts.agg(F.sum("est_incidents").alias("n")).collect()[0]["n"] or 0
    return counts.where(F.col("est_incidents") >= F.lit(share * total))


def delay_median_by_incident(facts: DataFrame) -> DataFrame:
    """Exact median delay per stored label, without holding a label's rows in one task.

    One aggregate counts rows per (label, delay value), NULL and NaN delays folded
    into one NULL value so that labels without a real delay still appear.  A running
    count over a label's distinct values (bounded by the value domain, not by rows)
    then locates the middle one or two values.
    """
    counts = facts.groupBy("incident", value_or_null("delay").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    real = F.col("v").isNotNull()
    c_real = F.when(real, F.col("c")).otherwise(F.lit(0))
    w = Window.partitionBy("incident").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    wall = Window.partitionBy("incident")
    ranked = (counts.withColumn("cum", F.sum(c_real).over(w)).withColumn("n", F.sum(c_real).over(wall))
              .withColumn("before", F.col("cum") - c_real))
    lo = F.floor((F.col("n") + 1) / 2)  # 1-based positions of the middle value(s)
    hi = F.floor(F.col("n") / 2) + 1
    at_lo = real & (F.col("before") < lo) & (lo <= F.col("cum"))
    at_hi = real & (F.col("before") < hi) & (hi <= F.col("cum"))
    median = (F.max(F.when(at_lo, F.col("v"))) + F.max(F.when(at_hi, F.col("v")))) / 2
    return ranked.groupBy("incident").agg(F.max("n").cast("long").alias("n_delay"), median.alias("median_delay"))


DELAY_MEDIAN_BY_INCIDENT_SQL = """
SELECT incident, count(CASE WHEN NOT isnan(delay) THEN delay END) AS n_delay,
       median(CASE WHEN NOT isnan(delay) THEN delay END) AS median_delay
FROM delay_facts GROUP BY incident
"""


def delay_weather_regression(facts: DataFrame) -> DataFrame:
    """Least-squares fit of delay on the six weather measures, via distributed normal equations.

    Two passes: column means, then centered cross-products (numerically stable).
    The 6x6 system is solved on the driver; the intercept follows from the means.
    """
    spark = facts.sparkSession
    ok = is_value("delay")
    for c in WEATHER_COLUMNS:
        ok = ok & is_value(c)
    rows = facts.where(ok).select("delay", *WEATHER_COLUMNS)
    means = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("delay").alias("y"),
                     *[F.avg(c).alias(c) for c in WEATHER_COLUMNS]).collect()[0]
    n = int(means["n"])
    k = len(WEATHER_COLUMNS)
    if n == 0:
        coef = [None] * (k + 1)
    else:
        cen = {c: F.col(c) - F.lit(float(means[c])) for c in WEATHER_COLUMNS}
        yc = F.col("delay") - F.lit(float(means["y"]))
        aggs = [F.sum(cen[a] * cen[b]).alias(f"x{i}_{j}") for i, a in enumerate(WEATHER_COLUMNS)
                for j, b in enumerate(WEATHER_COLUMNS) if j >= i]
        aggs += [F.sum(cen[a] * yc).alias(f"y{i}") for i, a in enumerate(WEATHER_COLUMNS)]
        sums = rows.agg(*aggs).collect()[0]
        xtx = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                xtx[i, j] = xtx[j, i] = sums[f"x{i}_{j}"]
        xty = np.array([sums[f"y{i}"] for i in range(k)])
        beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
        intercept = float(means["y"]) - float(sum(beta[i] * float(means[c]) for i, c in enumerate(WEATHER_COLUMNS)))
        coef = [intercept] + [float(b) for b in beta]
    terms = ["intercept"] + WEATHER_COLUMNS
    return spark.createDataFrame([(t, c, n) for t, c in zip(terms, coef)], "term STRING, coefficient DOUBLE, rows BIGINT")


def _valid_points(facts: DataFrame) -> DataFrame:
    """Distinct valid positions with their number of rows (``w``); repeats weigh in, not re-scanned."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return (facts.where(is_value(lat) & is_value(lon) & lat.between(-90, 90) & lon.between(-180, 180)
                        & ~((lat == 0) & (lon == 0)))
            .groupBy(lat.alias("lat"), lon.alias("lon")).agg(F.count(F.lit(1)).cast("double").alias("w")))


def _centers_literal(centers: list[tuple[float, float]]):
    """Centers as one array literal: its values change between iterations, the plan does not,
    so Spark reuses the compiled code instead of generating it again for new constants."""
    return F.array(*[F.struct(F.lit(i).alias("k"), F.lit(a).alias("lat"), F.lit(b).alias("lon"))
                     for i, (a, b) in enumerate(centers)])


def _nearest(centers: list[tuple[float, float]]):
    """(distance, number) of the nearest center; a strict comparison keeps the lower number on ties."""
    def step(acc, c):
        d = (F.col("lat") - c["lat"]) ** 2 + (F.col("lon") - c["lon"]) ** 2
        return F.when(d < acc["d"], F.struct(d.alias("d"), c["k"].alias("k"))).otherwise(acc)

    start = F.struct(F.lit(float("inf")).alias("d"), F.lit(-1).alias("k"))
    return F.aggregate(_centers_literal(centers), start, step)


def _assign(points: DataFrame, centers: list[tuple[float, float]]) -> DataFrame:
    """Nearest center by squared degree difference; ties go to the lower number."""
    return points.withColumn("cluster", _nearest(centers)["k"])


def _farthest_points(points: DataFrame, centers: list[tuple[float, float]], n: int) -> list[tuple[float, float]]:
    """The ``n`` points farthest from their nearest center (a top-n, used to fill empty clusters)."""
    rows = (points.select("lat", "lon", _nearest(centers)["d"].alias("d"))
            .orderBy(F.desc("d"), "lat", "lon").limit(n).collect())
    return [(float(r["lat"]), float(r["lon"])) for r in rows]


def incident_hotspot_clusters(facts: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Eight incident hotspots that are a k-means fixed point.

    Rows are reduced to distinct positions weighted by their row counts, which
    leaves the k-means objective unchanged.  Seeds come from Spark ML's weighted
    k-means|| ; Lloyd iterations then run as DataFrame aggregations (centers as
    literals, one map-side-combined weighted mean per cluster) until no position
    changes its cluster.  Empty clusters are filled at once with the positions
    farthest from any center.  Clusters are numbered by (lat, lon) of their center.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    spark = facts.sparkSession
    points = _valid_points(facts).persist()
    distinct = points.limit(k + 1).count()
    if distinct == 0:
        points.unpersist()
        return spark.createDataFrame([], "cluster INT, center_lat DOUBLE, center_lon DOUBLE, members BIGINT")
    vec = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    model = KMeans(k=min(k, distinct), seed=seed, maxIter=60, tol=0.0, weightCol="w",
                   initMode="k-means||").fit(vec)
    centers = sorted({(float(c[0]), float(c[1])) for c in model.clusterCenters()})
    before, k = None, min(k, distinct)
    while True:
        moved = F.lit(True) if before is None else _nearest(before)["k"] != F.col("cluster")
        stats = (_assign(points, centers).groupBy("cluster")
                 .agg((F.sum(F.col("lat") * F.col("w")) / F.sum("w")).alias("center_lat"),
                      (F.sum(F.col("lon") * F.col("w")) / F.sum("w")).alias("center_lon"),
                      F.sum("w").cast("long").alias("members"), F.max(moved).alias("moved")).collect())
        if len(stats) == k and not any(r["moved"] for r in stats):
            break
        before = centers
        centers = [(float(r["center_lat"]), float(r["center_lon"])) for r in sorted(stats, key=lambda r: r["cluster"])]
        if len(centers) < k:
            centers, before = centers + _farthest_points(points, centers, k - len(centers)), None
    points.unpersist()
    rows = sorted((float(r["center_lat"]), float(r["center_lon"]), r["members"]) for r in stats)
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                 "cluster INT, center_lat DOUBLE, center_lon DOUBLE, members BIGINT")


def severe_delay_features(facts: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Model inputs: weather (0 plus a missing flag when NULL or NaN), hour of day,
    normalized incident and direction, and the label ``delay >= threshold``."""
    weather = []
    for c in WEATHER_COLUMNS:
        weather.append(F.coalesce(value_or_null(c), F.lit(0.0)).alias(c))
        weather.append((~is_value(c)).cast("double").alias(f"{c}_missing"))
    return facts.where(is_value("delay")).select(
        *weather,
        F.coalesce(F.hour("timestamp").cast("double"), F.lit(-1.0)).alias("hour"),
        F.coalesce(F.lower(strip_space(F.col("incident"))), F.lit("unknown")).alias("incident_key"),
        F.coalesce(F.upper(strip_space(F.col("direction"))), F.lit("unknown")).alias("direction_key"),
        (F.col("delay") >= F.lit(threshold)).cast("double").alias("label"),
        F.col("delay"), F.col("incident"), F.col("direction"), F.col("vehicle"), F.col("timestamp"),
    )


def holdout_split(data: DataFrame, holdout: float = 0.2, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """(train, test) split by a hash of each row's content, independent of partitioning."""
    bucket = F.pmod(F.xxhash64(*data.columns, F.lit(seed)), F.lit(1000))
    cut = int(holdout * 1000)
    return data.where(bucket >= cut), data.where(bucket < cut)


def fit_severe_delay_model(features: DataFrame, label_features: int = 1024):
    """Fit the severe-delay model on rows from :func:`severe_delay_features`; returns a PipelineModel.

    Labels are free text, so they are hashed into ``label_features`` columns: neither the
    model nor the driver grows with them.  The fit runs until it converges.  Every step reads
    all rows again, far larger than in their file, so they are dealt out evenly first.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher, VectorAssembler

    numeric = [c for c in features.columns if c in WEATHER_COLUMNS or c.endswith("_missing")] + ["hour"]
    stages = [
        FeatureHasher(inputCols=["incident_key", "direction_key"], outputCol="labels", numFeatures=label_features),
        VectorAssembler(inputCols=numeric + ["labels"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=1000, regParam=0.001),
    ]
    columns = features.select(*numeric, "incident_key", "direction_key", "label")
    parts = max(features.sparkSession.sparkContext.defaultParallelism, -(-features.count() // FITTED_ROWS))
    train = columns.repartition(parts).persist()
    try:
        return Pipeline(stages=stages).fit(train)
    finally:
        train.unpersist()


def score_severe_delay(model, features: DataFrame) -> DataFrame:
    """Score rows from :func:`severe_delay_features`: true label, probability and predicted class."""
    from pyspark.ml.functions import vector_to_array

    return model.transform(features).select(
        "incident", "direction", "vehicle", "timestamp", "delay", *WEATHER_COLUMNS,
        (F.col("label") == 1.0).alias("severe"),
        vector_to_array("probability")[1].alias("p_severe"),
        (F.col("prediction") == 1.0).alias("predicted_severe"))


def severe_delay_classifier(facts: DataFrame, threshold: float = 30.0, seed: int = 11,
                            holdout: float = 0.2, model_path: str | None = None) -> DataFrame:
    """Train a logistic model for delay >= ``threshold`` minutes and score held-out rows.

    Returns the held-out rows with the true label, the predicted probability and
    class.  With ``model_path`` the fitted model is also saved there, so new rows
    can be scored later with ``PipelineModel.load`` and :func:`score_severe_delay`.
    """
    train, test = holdout_split(severe_delay_features(facts, threshold), holdout, seed)
    model = fit_severe_delay_model(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return score_severe_delay(model, test)
