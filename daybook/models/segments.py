"""Customer segmentation by k-means clustering on booking behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.bookings import is_cancelled
from daybook.sources.datasets import read_table
from daybook.sources.scratch import materialize

# Log transforms keep an outlier, such as an agency with a tenth of all bookings, from forming its own cluster.
FEATURE_EXPRESSIONS = (
    "ln(1 + bookings)",
    "ln(1 + mean_amount)",
    "hotel_share",
    "cancelled_share",
)


def build_customer_features(bookings: DataFrame) -> DataFrame:
    """Compute each customer's booking count, mean amount, hotel share and cancellation rate."""
    return (
        bookings.filter("customer_id IS NOT NULL AND amount >= 0")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("bookings"),
            F.expr("double(sum(amount)) / count(*) AS mean_amount"),
            F.expr("count_if(booking_type = 'Hotel') / count(*) AS hotel_share"),
            (F.count_if(is_cancelled()) / F.count("*")).alias("cancelled_share"),
        )
    )


def segment(bookings: DataFrame, n_segments: int = 5, seed: int = 0) -> DataFrame:
    """Cluster customers on standardised features and return ``build_customer_features`` with a ``segment``."""
    customers = materialize(build_customer_features(bookings))
    feature_stats = customers.selectExpr(
        *(
            f"struct(avg({expr}), stddev_pop({expr}), min({expr}) < max({expr}))"
            for expr in FEATURE_EXPRESSIONS
        )
    ).first()
    scaled_features = [
        (F.expr(expr) - mean) / stddev
        for expr, (mean, stddev, has_variance) in zip(
            FEATURE_EXPRESSIONS, feature_stats
        )
        if has_variance
    ]
    if not scaled_features:
        return customers.withColumn("segment", F.lit(0))
    feature_vectors = customers.withColumn(
        "features", array_to_vector(F.array(scaled_features))
    )
    kmeans = KMeans(
        k=n_segments, seed=seed, maxIter=60, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(feature_vectors).transform(feature_vectors).drop("features")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments with similar booking behaviour."""
    return segment(read_table(spark, data_dir, "booking_feed"))
