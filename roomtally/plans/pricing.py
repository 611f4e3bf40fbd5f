"""A nightly-price model trained on the snapshot.

Features: room type and city (indexed, one-hot), coordinates, stay rules,
availability and review activity. The target is log(1 + price), which
tames the heavy upper tail; predictions are mapped back to prices.

Training is Spark ML gradient-boosted trees: histograms are aggregated
across tasks, so no partition of the data reaches the driver. Lines are
split into training and held-out sets by a hash of ``line_no``, so the
split does not depend on partitioning and is the same on every run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.operators.clean import clean_for_documents
from roomtally.sources import tables

NUMERIC = [
    "latitude",
    "longitude",
    "_log_min_nights",
    "availability_365",
    "_log_reviews",
    "reviews_per_month",
    "number_of_reviews_ltm",
]


def training_frame(clean: DataFrame, test_share: float = 0.2, seed: int = 5) -> DataFrame:
    """Located lines with features, target and ``split``, the same on every run.

    A line trains the model (``train``), is held out (``test``) or has no price
    above 0 to learn from (``unpriced``).
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("line_no")), F.lit(1000)) / F.lit(1000.0)
    return (
        clean.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .withColumn("_log_min_nights", F.log1p(F.col("minimum_nights").cast("double")))
        .withColumn("_log_reviews", F.log1p(F.col("number_of_reviews").cast("double")))
        .withColumn("_label", F.log1p(F.when(F.col("price") > 0, F.col("price"))))
        .withColumn("split", F.when(F.col("price") > 0, F.when(draw < test_share, "test").otherwise("train")).otherwise("unpriced"))
    )


def in_parts(frame: DataFrame) -> DataFrame:
    """The columns that training and estimates need, in parts of bounded size however large the extract's files are.

    Training reads its rows again for every level of every tree. Sums depend on the order
    of rows in their last digits, so lines keep theirs.
    """
    rows = frame.select("line_no", "id", "city", "room_type", "price", *NUMERIC, "_label", "split")
    return rows.hint("rebalance").sortWithinPartitions("line_no")


def pipeline(max_iter: int = 40, max_depth: int = 5, seed: int = 5) -> Pipeline:
    """Indexing, encoding, assembling and the boosted trees."""
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"_{c}_ix", handleInvalid="keep") for c in ("room_type", "city")
    ]
    encoder = OneHotEncoder(inputCols=["_room_type_ix", "_city_ix"], outputCols=["_room_vec", "_city_vec"])
    assembler = VectorAssembler(
        inputCols=["_room_vec", "_city_vec", *NUMERIC], outputCol="_features", handleInvalid="keep"
    )
    trees = GBTRegressor(
        featuresCol="_features", labelCol="_label", predictionCol="_pred", maxIter=max_iter, maxDepth=max_depth,
        seed=seed,
    )
    return Pipeline(stages=[*indexers, encoder, assembler, trees])


def train(frame: DataFrame, **params) -> PipelineModel:
    """Fit the pipeline on the training lines."""
    return pipeline(**params).fit(frame.where(F.col("split") == "train"))


def estimates(frame: DataFrame, model: PipelineModel) -> DataFrame:
    """Predicted prices for all lines."""
    return model.transform(frame).select(
        "line_no", "id", "city", "room_type", "price", F.expm1("_pred").alias("predicted_price"), "split", "_label", "_pred"
    )


def log_rmse(predictions: DataFrame) -> float:
    """Root mean squared error of log(1 + price)."""
    return RegressionEvaluator(labelCol="_label", predictionCol="_pred", metricName="rmse").evaluate(predictions)


def price_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on the snapshot and estimate the price of every line with coordinates, priced or not."""
    frame = training_frame(clean_for_documents(tables.listing_rows(spark, root), job="price_model"))
    frame = in_parts(frame).checkpoint()
    model = train(frame)
    return estimates(frame, model).drop("_label", "_pred")
