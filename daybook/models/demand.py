"""Daily booking forecasts from a linear trend with multiplicative day-of-week seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.values import parse_as
from daybook.schemas import DATE
from daybook.sources.datasets import read_table
from daybook.sources.scratch import materialize

BOOKING_TYPES = ["Hotel", "Flight"]
# The trend is fitted on the full history with exponentially decaying weights, so that it tracks yearly seasonality.
HALF_LIFE_DAYS = 14
FORECAST_DAYS = 14
# Bookings can arrive weeks late, so the most recent days are incomplete.
UNSETTLED_DAYS = 28


def forecast(bookings: DataFrame, cutoff: date | None) -> DataFrame:
    """Return ``actual`` bookings and the ``forecast`` as of the cutoff, per booking type and day after it."""
    cutoff_date = F.lit(cutoff).cast(DATE)
    daily_counts = materialize(
        bookings.filter(F.col("booking_type").isin(BOOKING_TYPES))
        .filter(F.col("booking_date") <= cutoff_date + FORECAST_DAYS)
        .groupBy("booking_type", F.datediff("booking_date", cutoff_date).alias("day"))
        .agg(F.count("*").alias("actual"))
    )
    # Start each type's date spine at its first booking, since earlier days carry no information about its demand.
    first_forecast_day = bookings.sparkSession.range(1).select(
        F.explode(F.lit(BOOKING_TYPES)).alias("booking_type"), F.lit(1)
    )
    date_spine = (
        daily_counts.select("booking_type", "day")
        .union(first_forecast_day)
        .groupBy("booking_type")
        .agg(F.explode(F.sequence(F.min("day"), F.lit(FORECAST_DAYS))).alias("day"))
    )
    type_window = Window.partitionBy("booking_type")
    weekday_window = Window.partitionBy("booking_type", F.pmod("day", 7))
    seasonal_factor = F.try_divide(
        F.avg("known").over(weekday_window), F.avg("known").over(type_window)
    )
    day = F.col("day").cast("double")
    level = F.col("level")
    weight = F.when(level.isNotNull(), F.pow(2, day / HALF_LIFE_DAYS))

    def ewma(value: Column) -> Column:
        return F.try_divide(
            F.sum(weight * value).over(type_window), F.sum(weight).over(type_window)
        )

    variance = ewma(day * day) - ewma(day) ** 2
    slope = F.when(
        variance > 1e-6, (ewma(day * level) - ewma(day) * ewma(level)) / variance
    ).otherwise(0.0)
    prediction = (ewma(level) + slope * (day - ewma(day))) * F.coalesce(
        "factor", F.lit(1.0)
    )
    return (
        date_spine.join(daily_counts, ["booking_type", "day"], "left")
        .fillna(0, "actual")
        .withColumn("known", F.when(day <= 0, F.col("actual")))
        .withColumn("factor", seasonal_factor)
        .withColumn("level", F.try_divide("known", "factor"))
        .select(
            "booking_type",
            F.date_add(cutoff_date, "day").alias("booking_date"),
            "actual",
            F.greatest(prediction, F.lit(0.0)).alias("forecast"),
        )
        .filter(F.col("booking_date") > cutoff_date)
    )


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks of hotel and flight bookings from a cutoff four weeks before the latest batch.

    The result is empty if no batch name parses as a yyyy-MM-dd date.
    """
    bookings = read_table(spark, data_dir, "booking_feed")
    cutoff = F.max(parse_as(F.col("date_str"), DATE)) - UNSETTLED_DAYS
    return forecast(
        bookings, bookings.select("date_str").distinct().agg(cutoff).first()[0]
    )
