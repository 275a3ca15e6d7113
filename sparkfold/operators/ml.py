"""Model fitting and scoring: naive Bayes, elastic-net regression and ALS."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel as SparkNaiveBayesModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.operators.ordering import global_row_number


@dataclass
class NaiveBayesModel:
    """Multinomial naive Bayes as two small tables.

    ``classes`` holds one row per label with its log prior and the log weight
    of a feature the class never saw; ``weights`` holds the log weight of
    every (feature, label) seen in training. Both are bounded by the label
    count times the feature dimension, never by the number of samples.
    """

    classes: DataFrame
    weights: DataFrame
    num_features: int
    smoothing: float

    def save(self, path: str, overwrite: bool = False) -> None:
        """Write the model under ``path``; an existing model is an error unless ``overwrite``."""
        mode = "overwrite" if overwrite else "errorifexists"
        spark = self.classes.sparkSession
        (spark.createDataFrame([(self.num_features, self.smoothing)], "num_features int, smoothing double")
         .write.mode(mode).parquet(f"{path}/meta"))
        self.classes.coalesce(1).write.mode(mode).parquet(f"{path}/classes")
        self.weights.write.mode(mode).parquet(f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayesModel":
        meta = spark.read.parquet(f"{path}/meta").first()
        return cls(spark.read.parquet(f"{path}/classes"), spark.read.parquet(f"{path}/weights"),
                   int(meta["num_features"]), float(meta["smoothing"]))

    def dense_weights(self) -> dict[float, tuple[float, list[float]]]:
        """Per label: (log prior, log weight of features 1..num_features).

        Collecting is bounded by labels x feature dimension, not by samples.
        """
        info = {r["label"]: r for r in self.classes.collect()}
        dense = {c: [r["default_log_weight"]] * self.num_features for c, r in info.items()}
        for r in self.weights.collect():
            if 1 <= r["feature"] <= self.num_features:
                dense[r["label"]][r["feature"] - 1] = r["log_weight"]
        return {c: (info[c]["log_prior"], dense[c]) for c in sorted(info)}

    def predict(self, samples: DataFrame, indices_col: str = "indices",
                values_col: str = "values") -> DataFrame:
        """Add ``prediction``: the label maximising log prior plus sum of x_j * log weight.

        Each label's weights travel inside the plan as one array (bounded by
        the feature dimension), so scoring is a per-row dot product with no
        shuffle or join. Ties go to the smallest label; a sample without
        features gets the label of the largest prior.
        """
        model = self.dense_weights()
        labels = list(model)
        if not labels:
            return samples.withColumn("prediction", F.lit(None).cast("double"))
        pairs = F.arrays_zip(F.col(indices_col).alias("j"), F.col(values_col).alias("x"))
        scores = []
        for c in labels:
            prior, weights = model[c]
            w = F.array(*[F.lit(float(v)) for v in weights])
            dot = F.aggregate(pairs, F.lit(0.0), lambda acc, t: acc + t["x"] * F.get(w, t["j"] - 1))
            scores.append(F.lit(prior) + dot)
        score_arr = F.array(*scores)
        pick = F.array_position(score_arr, F.array_max(score_arr))
        label_arr = F.array(*[F.lit(float(c)) for c in labels])
        return samples.withColumn("prediction", F.element_at(label_arr, pick.cast("int")))


def fit_naive_bayes(samples: DataFrame, num_features: int, smoothing: float = 1.0,
                    label_col: str = "label", indices_col: str = "indices",
                    values_col: str = "values") -> NaiveBayesModel:
    """Fit multinomial naive Bayes on sparse rows ``(label, indices, values)``.

    prior_c = log((N_c + s) / (N + C s)) and
    weight_cj = log((S_cj + s) / (S_c + D s)), where S_cj sums feature j over
    class c and D is ``num_features``. Training is two distributed
    aggregations; values must be non-negative.
    """
    s = float(smoothing)
    per_class = samples.groupBy(F.col(label_col).alias("label")).agg(
        F.count(F.lit(1)).alias("n_c"),
        F.sum(F.aggregate(F.col(values_col), F.lit(0.0), lambda a, v: a + v)).alias("s_c"))
    stats = per_class.collect()
    n = sum(r["n_c"] for r in stats)
    c = len(stats)
    spark = samples.sparkSession
    class_rows = [(float(r["label"]), math.log((r["n_c"] + s) / (n + c * s)),
                   math.log(s / ((r["s_c"] or 0.0) + num_features * s)),
                   float(r["s_c"] or 0.0)) for r in stats]
    classes = spark.createDataFrame(
        class_rows, "label double, log_prior double, default_log_weight double, s_c double")
    feature_sums = (samples.select(F.col(label_col).alias("label"), F.explode(F.arrays_zip(
                        F.col(indices_col).alias("feature"), F.col(values_col).alias("x"))).alias("_t"))
                    .groupBy("label", F.col("_t.feature").cast("int").alias("feature"))
                    .agg(F.sum("_t.x").alias("s_cj")))
    weights = (feature_sums.join(F.broadcast(classes.select("label", "s_c")), "label")
               .select("feature", "label",
                       F.log((F.col("s_cj") + F.lit(s))
                             / (F.col("s_c") + F.lit(num_features * s))).alias("log_weight")))
    return NaiveBayesModel(classes.drop("s_c"), weights, num_features, s)


def sparse_vectors(indices: str, values: str, size: int, one_based: bool = True):
    """Column of ML sparse vectors from parallel index and value arrays.

    An Arrow-batched Python function, for callers that need ``pyspark.ml``
    vectors; the library's own naive Bayes works on the arrays directly.
    """
    shift = 1 if one_based else 0

    def build(idx, vals):
        return SparseVector(size, [int(i) - shift for i in idx], [float(v) for v in vals])

    return F.udf(build, VectorUDT(), useArrow=True)(F.col(indices), F.col(values))


def fit_naive_bayes_vectors(samples: DataFrame, features_col: str = "features",
                            label_col: str = "label",
                            smoothing: float = 1.0) -> SparkNaiveBayesModel:
    """Spark ML multinomial naive Bayes on a vector column (for example from LIBSVM)."""
    nb = NaiveBayes(featuresCol=features_col, labelCol=label_col, smoothing=smoothing,
                    modelType="multinomial")
    return nb.fit(samples)


def classification_accuracy(predictions: DataFrame, label_col: str = "label",
                            prediction_col: str = "prediction") -> DataFrame:
    """One row: the share of rows whose prediction equals the label."""
    return predictions.agg(F.avg((F.col(prediction_col) == F.col(label_col)).cast("double"))
                           .alias("accuracy"))


def fit_elastic_net(train: DataFrame, feature_cols: list[str], label_col: str = "label",
                    reg: float = 0.3, l1_ratio: float = 0.8, max_iter: int = 100,
                    tol: float = 1e-6) -> LinearRegressionModel:
    """Elastic-net least squares with a fitted, unpenalised intercept and standardisation."""
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(train)
    lr = LinearRegression(featuresCol="features", labelCol=label_col, regParam=reg,
                          elasticNetParam=l1_ratio, maxIter=max_iter, tol=tol,
                          fitIntercept=True, standardization=True)
    return lr.fit(assembled)


def predict_elastic_net(model: LinearRegressionModel, rows: DataFrame,
                        feature_cols: list[str]) -> DataFrame:
    """Score ``rows`` with a fitted model; adds ``prediction``."""
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(rows)
    return model.transform(assembled).drop("features")


@dataclass
class RatingModel:
    """A factorisation with the tables that number its users and items densely.

    Spark's ALS takes 32-bit ids; ``users`` and ``items`` map ids of any size to them.
    """

    als: ALSModel
    users: DataFrame
    items: DataFrame


def _dense_ids(ratings: DataFrame, col: str, name: str) -> DataFrame:
    numbered = global_row_number(ratings.select(col).distinct(), [col], name=name)
    return numbered.withColumn(name, F.col(name).cast("int"))


def fit_als(ratings: DataFrame, rank: int = 10, max_iter: int = 5, reg: float = 0.01,
            seed: int = 42, user_col: str = "user_id", item_col: str = "item_id",
            rating_col: str = "rating") -> RatingModel:
    """Explicit-feedback matrix factorisation; rows without user, item or rating are ignored."""
    known = ratings.select(user_col, item_col, F.col(rating_col).cast("float").alias("_rating")).dropna()
    users, items = _dense_ids(known, user_col, "_user"), _dense_ids(known, item_col, "_item")
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="_user",
              itemCol="_item", ratingCol="_rating", coldStartStrategy="drop",
              implicitPrefs=False)
    rows = known.join(users, user_col).join(items, item_col).select("_user", "_item", "_rating")
    return RatingModel(als.fit(rows), users, items)


def als_predict(model: RatingModel, rows: DataFrame, user_col: str = "user_id",
                item_col: str = "item_id") -> DataFrame:
    """Predicted rating for rows whose user and item both have factors; others drop."""
    scored = model.als.transform(rows.join(model.users, user_col).join(model.items, item_col))
    return scored.drop("_user", "_item").withColumn("prediction", F.col("prediction").cast("double"))


def als_recommend(model: RatingModel, users: DataFrame, names: DataFrame, k: int = 10,
                  user_col: str = "user_id", item_col: str = "item_id") -> DataFrame:
    """Top-``k`` items per listed user by factor dot product, named and ranked."""
    subset = model.users.join(users.select(user_col).distinct(), user_col)
    flat = (model.als.recommendForUserSubset(subset.select("_user"), k)
            .select("_user", F.posexplode("recommendations").alias("_pos", "_rec"))
            .select("_user", "_pos", "_rec._item", F.col("_rec.rating").cast("double").alias("score")))
    found = flat.join(subset, "_user").join(model.items, "_item").select(
        F.col(user_col).alias("user_id"), F.col(item_col).alias("item_id"), "score",
        (F.col("_pos") + 1).cast("int").alias("rank"))
    return (found.join(names.select("item_id", "title"), "item_id", "left")
            .select("user_id", "item_id", "title", "score", "rank"))
