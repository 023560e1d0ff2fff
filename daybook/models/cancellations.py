"""Cancellation prediction with logistic regression on bucketed booking features."""

from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.bookings import is_cancelled
from daybook.models.holdout import split_by_batch
from daybook.sources.datasets import read_table
from daybook.sources.scratch import materialize
from daybook.sources.warehouse import Warehouse

# Bucket the raw values so that outliers (such as a 100x amount) and nulls don't distort the fit.
FEATURE_BUCKETS = {
    "type_band": "lower(trim(booking_type))",
    "amount_band": "floor(3 * log2(amount))",
    "discount_band": "floor(20 * least(greatest(coalesce(try_divide(discount, amount), -1), -1), 1))",
    "quantity_band": "least(greatest(quantity, 0), 10)",
}
NUM_HASHED_FEATURES = 4096


def train(bookings: DataFrame) -> PipelineModel:
    """Fit the model on completed and cancelled bookings.

    Bookings are pre-aggregated by feature buckets and label. The optimiser then iterates over a
    few thousand weighted rows, and the feed is scanned once regardless of its size.
    """
    bucket_sql = ", ".join(
        f"CAST({expr} AS STRING) AS {name}" for name, expr in FEATURE_BUCKETS.items()
    )
    bucketizer = SQLTransformer(statement=f"SELECT *, {bucket_sql} FROM __THIS__")
    hasher = FeatureHasher(
        inputCols=list(FEATURE_BUCKETS),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )

    labelled = bookings.filter("booking_status IN ('Cancelled', 'Completed')")
    counts = (
        bucketizer.transform(labelled)
        .groupBy(*FEATURE_BUCKETS, is_cancelled().cast("bigint").alias("label"))
        .count()
    )
    # One pseudo-count per class keeps the fit defined when the data has only one class or is empty.
    prior = bookings.sparkSession.range(2, numPartitions=1).selectExpr(
        "id AS label", "1L AS count"
    )
    weighted_examples = hasher.transform(
        materialize(counts.unionByName(prior, allowMissingColumns=True))
    )
    regression = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5)
    return PipelineModel([bucketizer, hasher, regression.fit(weighted_examples)])


def score(model: PipelineModel, bookings: DataFrame) -> DataFrame:
    """Add the predicted cancellation ``probability`` to each booking. Booking status is not a feature."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(bookings).select(
        *bookings.columns, probability.alias("probability")
    )


def save_model(model: PipelineModel, warehouse: Warehouse) -> None:
    """Save the model to a new warehouse directory and mark it as active once the write completes."""
    registry = warehouse.table("cancellation_model")
    model_id = uuid4().hex
    model.save(f"{registry.path}/{model_id}")
    registry.note({"in_use": model_id})


def load_model(warehouse: Warehouse) -> PipelineModel:
    """Load the most recently saved model from the warehouse."""
    registry = warehouse.table("cancellation_model")
    return PipelineModel.load(f"{registry.path}/{registry.notes['in_use']}")


def cancellation_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on all but the latest twelve batches, save the model, and score the holdout batches."""
    training, holdout = split_by_batch(read_table(spark, data_dir, "booking_feed"))
    model = train(training)
    save_model(model, Warehouse.at(spark, output_dir))
    return score(model, holdout).select(
        "date_str",
        "booking_id",
        "customer_id",
        "amount",
        "booking_status",
        "probability",
    )
