"""Sensor fault jobs over ``sensor_readings``: features, label balance, logistic model.

Rows that share ``reading_id`` are copies, so jobs defined on readings (not rows)
keep one row per id by a ``distinct`` over just the columns they use. That is a
hash aggregation on the id (spread evenly, copies combined before the shuffle),
where ``dropDuplicates`` on the id would sort the whole table to pick ``first`` of
every text column.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigflow.operators import classify, features, metrics
from rigflow.sources.tables import read_table

log = logging.getLogger(__name__)

TABLE = "sensor_readings"
FEATURES = ["temperature", "pressure"]
LABEL = "fault"
SEED = 42


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def _readings(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """One row per reading id with ``cols`` (rows sharing an id are copies)."""
    return _rows(spark, data_dir).select("reading_id", *cols).distinct()


def _complete(df: DataFrame) -> DataFrame:
    return df.where(F.col("temperature").isNotNull() & F.col("pressure").isNotNull())


def assemble_sensor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``[temperature, pressure]`` per row (repeats kept); rows with a null feature are skipped."""
    packed = features.feature_array(_rows(spark, data_dir), FEATURES, "features", skip_nulls=True)
    return packed.select("reading_id", "features", "fault")


def standardize_sensor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and pressure divided by their sample standard deviations over all rows."""
    rows = _rows(spark, data_dir)
    return features.standardize(rows, FEATURES).select("reading_id", "temperature_std", "pressure_std")


def split_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/30 train/test tag per reading id, independent of partitioning."""
    ids = _rows(spark, data_dir).select("reading_id").distinct()
    return features.random_split(ids, "reading_id", 0.3, SEED)


def fault_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per fault label (null included) and their share of all readings."""
    counts = _readings(spark, data_dir, "fault").groupBy("fault").agg(F.count("*").alias("readings"))
    # ``counts`` has one row per label value, so an unpartitioned window over it is tiny.
    total = F.sum("readings").over(Window.partitionBy())
    return counts.select("fault", "readings", (F.col("readings") / total).alias("share"))


def fault_rate_per_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled readings, faults and fault rate per well."""
    labelled = _readings(spark, data_dir, "well_id", "fault").where(F.col("fault").isNotNull())
    g = labelled.groupBy("well_id").agg(
        F.count("*").alias("labelled"), F.count_if(F.col("fault") == 1).alias("faults"))
    return g.withColumn("fault_rate", F.col("faults") / F.col("labelled"))


def sensor_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, nulls, mean, sample standard deviation and range per feature and fault label."""
    rows = _rows(spark, data_dir)
    long = rows.select("fault", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("v")) for f in FEATURES])))
    return long.groupBy("feature", "fault").agg(
        F.count("v").alias("n"), F.count_if(F.col("v").isNull()).alias("nulls"),
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min_value"), F.max("v").alias("max_value"))


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return _complete(_readings(spark, data_dir, *FEATURES, LABEL)).where(F.col(LABEL).isNotNull())


def fit_fault_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood logistic regression of fault on temperature and pressure.

    One row per term: intercept, temperature, pressure. Fails on one-class labels.
    """
    fit = classify.fit_logistic(_training(spark, data_dir), FEATURES, LABEL)
    rows = [("intercept", fit.intercept)] + list(zip(FEATURES, fit.coefficients))
    return spark.createDataFrame(rows, "term string, coefficient double")


def score_fault_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault probability and 0/1 prediction for every reading with both features."""
    fit = classify.fit_logistic(_training(spark, data_dir), FEATURES, LABEL)
    scored = classify.score_logistic(_complete(_readings(spark, data_dir, *FEATURES, LABEL)), fit)
    return scored.select("reading_id", "probability", "prediction", "fault")


def predict_sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a seeded 70% of labelled readings; score the other 30% and the unlabelled ones.

    Features are packed by one fitted pipeline for both training and scoring. The
    held-out accuracy is written to the log.
    """
    readings = features.random_split(_complete(_readings(spark, data_dir, *FEATURES, LABEL)),
                                     "reading_id", 0.3, SEED)
    labelled = F.col(LABEL).isNotNull()
    train = readings.where(labelled & (F.col("split") == "train"))
    fit = classify.fit_logistic(train, FEATURES, LABEL)
    scope = readings.where(~labelled | (F.col("split") == "test")).withColumn(
        "split", F.when(labelled, F.col("split")).otherwise(F.lit("new")))
    scored = fit.model.transform(scope.withColumn("_label", F.lit(0.0)))
    scored = scored.withColumn("probability", F.col("_mu")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int"))
    out = scored.select("reading_id", "split", "temperature", "pressure", "probability", "prediction", "fault")
    acc = out.where(F.col("split") == "test").agg(
        F.avg((F.col("prediction") == F.col("fault")).cast("double"))).first()[0]
    log.info("fault model held-out accuracy: %s", acc)
    return out


def fault_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wells whose readings to be scored are distributed unlike the labelled ones, per feature.

    ``drifted`` if the Kolmogorov-Smirnov distance is beyond its 5% limit.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES])
    rows = _readings(spark, data_dir, "well_id", *FEATURES, LABEL).select("well_id", LABEL, F.inline(pairs)).where("value is not null")
    is_new = F.col(LABEL).isNull()
    found = metrics.ks_distance(rows.where(is_new), rows.where(~is_new), ["well_id"], "feature", "value")
    limit = 1.36 * F.sqrt(1 / F.col("new_values") + F.try_divide(F.lit(1), F.col("known_values")))
    return found.withColumn("drifted", F.col("distance") > limit)


# Reference SQL (DuckDB dialect) over a view ``sensor_readings``.

FAULT_MODEL_DRIFT_SQL = """
WITH r AS (SELECT DISTINCT reading_id, well_id, temperature, pressure, fault FROM sensor_readings),
v AS (SELECT well_id, fault IS NULL AS new, 'temperature' AS feature, temperature AS x FROM r WHERE temperature IS NOT NULL
      UNION ALL SELECT well_id, fault IS NULL, 'pressure', pressure FROM r WHERE pressure IS NOT NULL),
k AS (SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) AS upto, count(*) OVER (PARTITION BY feature) AS n FROM v WHERE NOT new),
w AS (SELECT well_id, feature, count(*) AS n FROM v WHERE new GROUP BY ALL),
p AS (SELECT DISTINCT w.well_id, w.feature, w.n, v.x FROM w JOIN v ON v.feature = w.feature AND (NOT v.new OR v.well_id = w.well_id)),
c AS (SELECT p.well_id, p.feature, p.n, p.x, count(v.x) AS upto FROM p LEFT JOIN v ON v.new AND v.well_id = p.well_id AND v.feature = p.feature AND v.x <= p.x GROUP BY ALL),
d AS (SELECT c.well_id, c.feature, c.n AS new_values, k.n AS known_values, max(abs(c.upto / c.n - k.upto / k.n)) AS distance
      FROM c ASOF JOIN (SELECT feature, x, max(upto) AS upto, n FROM k GROUP BY ALL) k ON k.feature = c.feature AND k.x <= c.x GROUP BY ALL),
b AS (SELECT w.well_id, w.feature, max(1.0 * e.upto / w.n) AS low  -- new values below all known ones
      FROM w JOIN (SELECT c.*, (SELECT min(x) FROM k WHERE k.feature = c.feature) AS least FROM c) e
        ON e.well_id = w.well_id AND e.feature = w.feature AND e.x < e.least GROUP BY ALL)
SELECT d.well_id, d.feature, new_values, known_values, greatest(distance, low) AS distance,
       greatest(distance, low) > 1.36 * sqrt(1 / new_values + 1 / known_values) AS drifted
FROM d LEFT JOIN b USING (well_id, feature)
"""

FAULT_LABEL_BALANCE_SQL = """
WITH r AS (SELECT DISTINCT reading_id, fault FROM sensor_readings)
SELECT fault, count(*) AS readings, count(*) / (SELECT count(*) FROM r) AS share
FROM r GROUP BY fault
"""

FAULT_RATE_PER_WELL_SQL = """
WITH r AS (SELECT DISTINCT reading_id, well_id, fault FROM sensor_readings WHERE fault IS NOT NULL)
SELECT well_id, count(*) AS labelled, count(*) FILTER (WHERE fault = 1) AS faults,
       count(*) FILTER (WHERE fault = 1) / count(*) AS fault_rate
FROM r GROUP BY well_id
"""

SENSOR_FEATURE_SUMMARY_SQL = """
SELECT feature, fault, count(v) AS n, count(*) - count(v) AS nulls, avg(v) AS mean,
       stddev_samp(v) AS stddev, min(v) AS min_value, max(v) AS max_value
FROM (SELECT 'temperature' AS feature, fault, temperature AS v FROM sensor_readings
      UNION ALL SELECT 'pressure', fault, pressure FROM sensor_readings)
GROUP BY feature, fault
"""

STANDARDIZE_SENSOR_FEATURES_SQL = """
WITH s AS (SELECT stddev_samp(temperature) AS st, stddev_samp(pressure) AS sp FROM sensor_readings)
SELECT reading_id,
       CASE WHEN temperature IS NULL THEN NULL WHEN coalesce(st, 0) = 0 THEN 0.0 ELSE temperature / st END AS temperature_std,
       CASE WHEN pressure IS NULL THEN NULL WHEN coalesce(sp, 0) = 0 THEN 0.0 ELSE pressure / sp END AS pressure_std
FROM sensor_readings, s
"""

SPLIT_SENSOR_READINGS_SQL = """
SELECT reading_id,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(reading_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.3
            THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT reading_id FROM sensor_readings)
"""
