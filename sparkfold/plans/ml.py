"""Regression and classification jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.operators.ml import (NaiveBayesModel, classification_accuracy, fit_elastic_net,
                                    fit_naive_bayes, fit_naive_bayes_vectors, predict_elastic_net)
from sparkfold.sources.files import read_libsvm
from sparkfold.operators.splits import hash_split
from sparkfold.session import scratch_path
from sparkfold.sources.tables import read_table

# Dimension of the sparse sample vectors (indices run 1..692).
SVM_NUM_FEATURES = 692


def _points(spark, folder):
    return read_table(spark, folder, "regression_points").filter(F.col("features_raw").isNotNull())


def regression_fit(spark: SparkSession, folder: str, reg: float = 0.3,
                   l1_ratio: float = 0.8) -> DataFrame:
    """Elastic-net fit of label on one feature: slope, intercept and rows used.

    With no usable rows there is nothing to fit: slope and intercept are NULL.
    """
    schema = "slope double, intercept double, n_rows bigint"
    points = _points(spark, folder)
    if points.isEmpty():
        return spark.createDataFrame([(None, None, 0)], schema)
    model = fit_elastic_net(points, ["features_raw"], reg=reg, l1_ratio=l1_ratio)
    n_rows = model.summary.numInstances
    return spark.createDataFrame([(float(model.coefficients[0]), float(model.intercept), int(n_rows))],
                                 schema)


def regression_fit_predict(spark: SparkSession, folder: str, seed: int = 42, reg: float = 0.3,
                           l1_ratio: float = 0.8) -> DataFrame:
    """Fit on a repeatable half of the points and predict the other half.

    Equal points are numbered, so that copies of one are split like any others.
    """
    copies = (_points(spark, folder).groupBy("label", "features_raw").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n")))))
    keyed = hash_split(copies.withColumn("_key", F.xxhash64("label", "features_raw", "_copy")), "_key",
                       seed, (0.5, 0.5)).drop("_key", "_copy", "_n")
    train = keyed.filter(F.col("split") == "train")
    test = keyed.filter(F.col("split") == "test").drop("split")
    if train.isEmpty():
        return test.select("features_raw", "label", F.lit(None).cast("double").alias("prediction"))
    model = fit_elastic_net(train, ["features_raw"], reg=reg, l1_ratio=l1_ratio)
    return predict_elastic_net(model, test, ["features_raw"]).select(
        "features_raw", "label", "prediction")


def _samples(spark, folder):
    return read_table(spark, folder, "svm_samples")


def naive_bayes_predict(spark: SparkSession, folder: str, smoothing: float = 1.0) -> DataFrame:
    """Train on every sample and predict each one's class."""
    samples = _samples(spark, folder)
    model = fit_naive_bayes(samples, SVM_NUM_FEATURES, smoothing)
    return model.predict(samples).select("sample_id", "label", "prediction")


def train_test_split(spark: SparkSession, folder: str, seed: int = 42,
                     weights: tuple[float, float] = (0.6, 0.4)) -> DataFrame:
    """A train/test label per sample that depends only on its id, the seed and weights."""
    return hash_split(_samples(spark, folder), "sample_id", seed, weights).select("sample_id", "split")


def naive_bayes_accuracy(spark: SparkSession, folder: str, seed: int = 42,
                         weights: tuple[float, float] = (0.6, 0.4),
                         smoothing: float = 1.0) -> DataFrame:
    """Train on 60% of samples, report sizes and accuracy on the other 40%."""
    split = hash_split(_samples(spark, folder), "sample_id", seed, weights)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    model = fit_naive_bayes(train, SVM_NUM_FEATURES, smoothing)
    acc = classification_accuracy(model.predict(test))
    sizes = split.agg(F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
                      F.count(F.when(F.col("split") == "test", 1)).alias("n_test"))
    row = sizes.first()
    return acc.select(F.lit(row["n_train"]).cast("bigint").alias("n_train"),
                      F.lit(row["n_test"]).cast("bigint").alias("n_test"), "accuracy")


def naive_bayes_round_trip(spark: SparkSession, folder: str, path: str | None = None,
                           overwrite: bool = False, smoothing: float = 1.0) -> DataFrame:
    """Save a trained model, load it back and score every sample with the loaded copy."""
    samples = _samples(spark, folder)
    model = fit_naive_bayes(samples, SVM_NUM_FEATURES, smoothing)
    target = path or scratch_path(spark, "naive-bayes-model")
    model.save(target, overwrite=overwrite)
    loaded = NaiveBayesModel.load(spark, target)
    return loaded.predict(samples).select("sample_id", "label", "prediction")


def naive_bayes_libsvm_confusion(spark: SparkSession, libsvm_path: str,
                                 num_features: int = SVM_NUM_FEATURES,
                                 smoothing: float = 1.0) -> DataFrame:
    """Spark ML naive Bayes on LIBSVM text (1-based indices), scored on its own rows.

    Returns the confusion counts ``(label, prediction, n)``.
    """
    samples = read_libsvm(spark, libsvm_path, num_features)
    if samples.isEmpty():
        return spark.createDataFrame([], "label double, prediction double, n bigint")
    model = fit_naive_bayes_vectors(samples, smoothing=smoothing)
    return (model.transform(samples).groupBy("label", "prediction")
            .agg(F.count(F.lit(1)).alias("n")))


def to_libsvm_lines(samples: DataFrame) -> DataFrame:
    """``label index:value ...`` text lines of sparse rows (indices kept 1-based)."""
    pairs = F.transform(F.arrays_zip("indices", "values"),
                        lambda t: F.concat(t["indices"].cast("string"), F.lit(":"),
                                           t["values"].cast("string")))
    return samples.select(F.concat_ws(" ", F.col("label").cast("string"),
                                      F.concat_ws(" ", pairs)).alias("value"))


# Reference SQL (DuckDB): multinomial naive Bayes with smoothing 1 over 692
# features, trained and scored on every sample; ties go to the smaller label.
NAIVE_BAYES_PREDICT_SQL = """
WITH t AS (
  SELECT sample_id, label, unnest(indices) AS j, unnest("values") AS x FROM svm_samples
), cls AS (
  SELECT label, count(*) AS n_c FROM svm_samples GROUP BY label
), tot AS (
  SELECT sum(n_c) AS n, count(*) AS c FROM cls
), sc AS (
  SELECT label, sum(x) AS s_c FROM t GROUP BY label
), pri AS (
  SELECT cls.label, ln((cls.n_c + 1.0) / (tot.n + tot.c * 1.0)) AS lp, coalesce(sc.s_c, 0.0) AS s_c
  FROM cls CROSS JOIN tot LEFT JOIN sc ON sc.label = cls.label
), w AS (
  SELECT t.label, t.j, ln((sum(t.x) + 1.0) / (any_value(pri.s_c) + 692.0)) AS lw
  FROM t JOIN pri ON pri.label = t.label GROUP BY t.label, t.j
), scores AS (
  SELECT s.sample_id, s.label, p.label AS cls,
         p.lp + coalesce(sum(t.x * coalesce(w.lw, ln(1.0 / (p.s_c + 692.0)))), 0.0) AS score
  FROM svm_samples s CROSS JOIN pri p
  LEFT JOIN t ON t.sample_id = s.sample_id
  LEFT JOIN w ON w.label = p.label AND w.j = t.j
  GROUP BY s.sample_id, s.label, p.label, p.lp, p.s_c
)
SELECT sample_id, label, cls AS prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY score DESC, cls) AS r FROM scores
) WHERE r = 1
"""
