"""Identity resolution: find customers who have more than one account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.values import normalize_text, all_not_null
from daybook.operators.components import find_connected_components
from daybook.operators.partitioning import skew_join
from daybook.operators.scd2 import IS_OPEN
from daybook.operators.similarity import find_similar_id_pairs
from daybook.sources.datasets import read_table, read_tables


def cluster_accounts(accounts: DataFrame) -> DataFrame:
    """Cluster IDs connected by shared contact details, returning each with its cluster's ID and size.

    The cluster ID is the lowest member ID. Emails are compared trimmed and lowercased, and phone numbers
    by their digits. Each account is linked only to the lowest ID sharing the contact, so a placeholder
    address adds just one edge per account.
    """
    valid_accounts = accounts.filter("customer_id IS NOT NULL").select(
        "customer_id", "email", "phone_number"
    )
    normalized_contacts = F.array(
        normalize_text("email"), F.regexp_replace("phone_number", "[^0-9]+", "")
    )
    contacts = (
        valid_accounts.distinct()
        .select(
            "customer_id", F.posexplode(normalized_contacts).alias("channel", "contact")
        )
        .filter("contact != ''")
    )
    shared_contacts = (
        contacts.groupBy("contact", "channel")
        .agg(
            F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
        )
        .filter("lowest < highest")
    )
    edges = skew_join(
        contacts, shared_contacts, ["contact", "channel"], "inner"
    ).select("customer_id", "lowest")

    components = find_connected_components(edges).toDF("customer_id", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    return (
        valid_accounts.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "customer_id"))
        .transform(skew_join, cluster_sizes, ["cluster_id"], "left")
        .selectExpr(
            "customer_id", "cluster_id", "coalesce(cluster_size, 1) AS cluster_size"
        )
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs that are linked, directly or transitively, by an email or phone number."""
    customer_feed, history = read_tables(
        spark, data_dir, "customer_feed", "stored_customers"
    )
    return cluster_accounts(customer_feed.drop("date_str").unionByName(history))


def find_near_duplicates(history: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find all pairs of current customers with similar names, blocking on the last address line."""
    has_postcode = F.col("customer_address").rlike(r"[0-9]{5}\z")
    current = history.filter(
        F.expr(IS_OPEN) & all_not_null("customer_id", "customer_name") & has_postcode
    ).select(
        F.col("customer_id").alias("id"),
        F.substring_index("customer_address", "\n", -1).alias("block"),
        normalize_text("customer_name").alias("text"),
    )
    return find_similar_id_pairs(current, max_edits).withColumnRenamed(
        "id", "customer_id"
    )


def customer_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of current customers in the same town and postcode with names within two edits."""
    return find_near_duplicates(read_table(spark, data_dir, "stored_customers"))
