"""Item-based hotel recommendations from co-occurrence with each customer's favourite hotel.

Each customer's favourite is paired with their other hotels instead of generating all pairs, so even
an agency that has booked every hotel adds only one pair per hotel. Within this module, a hotel's
popularity ``rank`` serves as its id.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.values import normalize_text, is_not_blank, all_not_null
from daybook.models.holdout import split_by_batch
from daybook.operators.order_statistics import with_rank
from daybook.operators.partitioning import skew_join
from daybook.sources.datasets import read_table
from daybook.sources.scratch import materialize


def count_hotel_bookings(bookings: DataFrame) -> DataFrame:
    """Return the booking ``count`` per customer and ``hotel``."""
    valid_bookings = bookings.filter("booking_type = 'Hotel'").filter(
        all_not_null("customer_id") & is_not_blank("hotel_name")
    )
    return valid_bookings.groupBy(
        "customer_id", normalize_text("hotel_name").alias("hotel")
    ).count()


def recommend(booking_counts: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` hotels not yet booked by each customer in ``count_hotel_bookings`` output."""
    booking_counts = materialize(booking_counts)
    guest_counts = booking_counts.groupBy("hotel").count()
    hotels = materialize(
        with_rank(guest_counts, [F.desc("count"), "hotel"]).drop("count")
    )
    interactions = booking_counts.join(hotels, "hotel").drop("hotel")
    # The favourite is the customer's most booked hotel. Ties go to the least popular, as it is the most informative.
    customers = materialize(
        interactions.groupBy("customer_id").agg(
            F.max(F.struct("count", "rank"))["rank"].alias("favourite"),
            F.count("*").alias("booked"),
        )
    )
    # Take one extra candidate per booked hotel, so that enough remain after the anti join removes those hotels.
    limit_sql = f"CAST(least(booked + {places}, {hotels.count()}) AS INT)"
    candidates_sql = f"slice(array_union(coalesce(related, array()), sequence(1L, {limit_sql})), 1, {limit_sql})"
    preference_window = Window.partitionBy("customer_id").orderBy("preference")
    return (
        skew_join(
            customers,
            _find_related_hotels(interactions, customers, places),
            ["favourite"],
            "left",
        )
        .selectExpr(
            "customer_id", f"posexplode_outer({candidates_sql}) AS (preference, rank)"
        )
        .join(interactions, ["customer_id", "rank"], "left_anti")
        .withColumn("place", F.row_number().over(preference_window))
        .filter(F.col("place") <= places)
        .join(hotels, "rank")
        .select("customer_id", "place", "hotel")
    )


def _find_related_hotels(
    interactions: DataFrame, customers: DataFrame, places: int
) -> DataFrame:
    """List related hotels per ``favourite`` by descending affinity, down-weighting customers with many hotels.

    Each list is truncated to a length that leaves enough new candidates even for the customer with the most hotels.
    """
    candidate_limits = customers.groupBy("favourite").agg(
        (F.max("booked") + places).alias("enough")
    )
    affinity_window = Window.partitionBy("favourite").orderBy(
        F.desc("affinity"), "rank"
    )
    return (
        interactions.join(customers, "customer_id")
        .filter("rank != favourite")
        .selectExpr(
            "stack(2, favourite, rank, rank, favourite) AS (favourite, rank)", "booked"
        )
        .groupBy("favourite", "rank")
        .agg(F.expr("sum(ceil(1000 / sqrt(booked))) AS affinity"))
        .withColumn("place", F.row_number().over(affinity_window))
        .join(candidate_limits, "favourite")
        .filter("place <= enough")
        .groupBy("favourite")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "rank")))["rank"].alias(
                "related"
            )
        )
    )


def hotel_recommendations(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Recommend ``places`` hotels to each hotel customer, training on all but the latest twelve batches."""
    training, _ = split_by_batch(read_table(spark, data_dir, "booking_feed"))
    return recommend(count_hotel_bookings(training), places)
