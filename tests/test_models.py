"""Tests that models outperform simple baselines on holdout data and handle empty or tiny inputs."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest

from daybook.models import cancellations, demand, recommendations, segments
from daybook.models.holdout import HELD_OUT_BATCHES
from tests.awkward_data import awkward_tables
from tests.support import (
    to_multiset,
    make_booking,
    query_duckdb,
    create_input_df,
    values,
    write_tables,
)

HOLDOUT_PREDICATE = (
    "date_str IN (SELECT DISTINCT date_str FROM booking_feed ORDER BY 1 DESC LIMIT 12)"
)


def make_edge_case_split():
    feed = awkward_tables()["booking_feed"]
    holdout_start = sorted({row["date_str"] for row in feed})[-HELD_OUT_BATCHES]
    train_rows = [row for row in feed if row["date_str"] < holdout_start]
    return train_rows, [row for row in feed if row["date_str"] >= holdout_start]


def test_cancellation_model_meets_holdout_auc_and_calibration_thresholds(
    spark, sample_dir
):
    scored_pdf = (
        cancellations.cancellation_model(spark, sample_dir).toArrow().to_pandas()
    )
    assert (
        len(scored_pdf)
        == query_duckdb(
            sample_dir, f"FROM booking_feed WHERE {HOLDOUT_PREDICATE}"
        ).num_rows
    )

    labeled_pdf = scored_pdf[scored_pdf.booking_status.isin(["Cancelled", "Completed"])]
    cancelled = labeled_pdf.booking_status == "Cancelled"
    u_statistic = (
        labeled_pdf.probability.rank()[cancelled].sum()
        - cancelled.sum() * (cancelled.sum() + 1) / 2
    )
    assert u_statistic / cancelled.sum() / (~cancelled).sum() >= 0.65
    assert labeled_pdf.probability.mean() == pytest.approx(cancelled.mean(), abs=0.03)


def test_holdout_labels_do_not_leak_and_saved_model_reproduces_scores(
    spark, awkward_dir, tmp_path, warehouse
):
    train_rows, holdout_rows = make_edge_case_split()
    all_cancelled = [{**row, "booking_status": "Cancelled"} for row in holdout_rows]
    modified_dir = write_tables(
        tmp_path / "data", booking_feed=train_rows + all_cancelled
    )
    for data_dir in (write_tables(tmp_path / "nothing"), modified_dir):
        cancellations.cancellation_model(spark, data_dir, warehouse.path)
    saved_model = cancellations.load_model(warehouse)

    expected = values(
        cancellations.cancellation_model(spark, awkward_dir), "probability"
    )
    rescored_df = cancellations.score(
        saved_model, create_input_df(spark, "booking_feed", all_cancelled)
    )
    assert all(0 <= probability <= 1 for probability in expected)
    assert values(rescored_df, "probability") == pytest.approx(expected)


def test_cancellation_probability_defaults_to_half_without_training_data(
    spark, tmp_path
):
    scored_df = cancellations.cancellation_model(
        spark, write_tables(tmp_path, booking_feed=[make_booking()])
    )
    assert values(scored_df, "probability") == [pytest.approx(0.5)]


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(
    spark, sample_dir
):
    actual = segments.customer_segments(spark, sample_dir).toArrow()
    features_sql = """
        SELECT customer_id, count(*), sum(amount)::DOUBLE / count(*),
               count(*) FILTER (booking_type = 'Hotel') / count(*),
               count(*) FILTER (booking_status = 'Cancelled') / count(*)
        FROM booking_feed WHERE customer_id IS NOT NULL AND amount >= 0 GROUP BY 1"""
    assert to_multiset(actual.drop("segment")) == to_multiset(
        query_duckdb(sample_dir, features_sql)
    )

    pdf = actual.to_pandas()
    features = np.c_[
        np.log1p(pdf[["bookings", "mean_amount"]]), pdf.hotel_share, pdf.cancelled_share
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(pdf)), pdf.segment].sum() <= 0.6 * (features**2).sum()
    )


@pytest.mark.parametrize("amounts", [[], [5, 5], [5, 5, 900]])
def test_identical_customers_share_segment_on_tiny_inputs(spark, amounts):
    bookings = [
        make_booking(customer_id=customer_id, amount=amount)
        for customer_id, amount in enumerate(amounts)
    ]
    actual = values(
        segments.segment(create_input_df(spark, "booking_feed", bookings)),
        "mean_amount",
        "segment",
    )
    assert [amount for amount, _ in actual] == amounts
    assert (
        len(set(actual)) == len({segment for _, segment in actual}) == len(set(amounts))
    )


def hotels_by_customer(data_dir, condition):
    customer_hotels = query_duckdb(
        data_dir,
        f"""SELECT customer_id, list(DISTINCT lower(trim(hotel_name, ' '))) AS hotels FROM booking_feed
            WHERE booking_type = 'Hotel' AND customer_id IS NOT NULL AND trim(hotel_name, ' ') <> ''
              AND {condition} GROUP BY 1""",
    )
    return {
        row["customer_id"]: set(row["hotels"]) for row in customer_hotels.to_pylist()
    }


def get_validated_recommendations(spark, data_dir, booked):
    """Return recommendations by customer, asserting each gets five unbooked hotels (or all, if fewer)."""
    recommended = defaultdict(list)
    for row in sorted(recommendations.hotel_recommendations(spark, data_dir).collect()):
        recommended[row.customer_id].append(row.hotel)
        assert row.place == len(recommended[row.customer_id])
    assert recommended.keys() <= booked.keys()
    catalogue = set().union(*booked.values())
    for customer_id, booked_hotels in booked.items():
        hotels = recommended[customer_id]
        unbooked = catalogue - booked_hotels
        assert len(hotels) == len(set(hotels) & unbooked) == min(5, len(unbooked))
    return recommended


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    booked, holdout = (
        hotels_by_customer(sample_dir, condition)
        for condition in (f"NOT {HOLDOUT_PREDICATE}", HOLDOUT_PREDICATE)
    )
    guest_counts = Counter(
        hotel for booked_hotels in booked.values() for hotel in booked_hotels
    )
    ranking = sorted(guest_counts, key=lambda hotel: (-guest_counts[hotel], hotel))
    baseline = {
        c: list(islice((h for h in ranking if h not in booked_hotels), 5))
        for c, booked_hotels in booked.items()
    }

    def count_hits(recommended):
        return sum(
            not holdout.get(customer_id, set()).isdisjoint(hotels)
            for customer_id, hotels in recommended.items()
        )

    assert count_hits(
        get_validated_recommendations(spark, sample_dir, booked)
    ) > count_hits(baseline)


def test_small_catalogue_recommendations_ignore_holdout_batches(
    spark, awkward_dir, tmp_path
):
    train_rows, holdout_rows = make_edge_case_split()
    modified_dir = write_tables(
        tmp_path,
        booking_feed=train_rows
        + [{**row, "hotel_name": "New"} for row in holdout_rows],
    )
    booked = hotels_by_customer(awkward_dir, f"NOT {HOLDOUT_PREDICATE}")
    expected = get_validated_recommendations(spark, awkward_dir, booked)
    assert get_validated_recommendations(spark, modified_dir, booked) == expected


def test_recommendations_and_forecast_are_empty_without_bookings(spark, empty_dir):
    assert recommendations.hotel_recommendations(spark, empty_dir).isEmpty()
    assert demand.daily_demand_forecast(spark, empty_dir).isEmpty()


def test_forecast_outperforms_trailing_four_week_mean(spark, large_sample_dir):
    (latest,) = query_duckdb(
        large_sample_dir, "SELECT max(TRY_CAST(date_str AS DATE)) FROM booking_feed"
    )[0]
    cutoff = latest.as_py() - timedelta(28)
    daily_counts = to_multiset(
        query_duckdb(
            large_sample_dir, "SELECT booking_type, booking_date FROM booking_feed"
        )
    )
    booking_types = ("Flight", "Hotel")
    baseline = {
        kind: sum(daily_counts[kind, cutoff - timedelta(lag)] for lag in range(28)) / 28
        for kind in booking_types
    }

    rows = sorted(demand.daily_demand_forecast(spark, large_sample_dir).collect())
    expected_keys = [
        (kind, cutoff + timedelta(horizon))
        for kind in booking_types
        for horizon in range(1, 15)
    ]
    assert [row[:3] for row in rows] == [
        (*key, daily_counts[key]) for key in expected_keys
    ]
    total_abs_error = sum(abs(row.actual - row.forecast) for row in rows)
    assert total_abs_error < sum(
        abs(row.actual - baseline[row.booking_type]) for row in rows
    )


def test_forecast_captures_weekly_seasonality_and_ignores_data_after_cutoff(spark):
    cutoff = date(2025, 3, 1)
    train_dates = [cutoff - timedelta(lag) for lag in range(28)]
    booking_dates = [day for day in train_dates for _ in range(1 + day.weekday())] + [
        cutoff + timedelta(1)
    ] * 500
    bookings_df = create_input_df(
        spark, "booking_feed", [make_booking(booking_date=day) for day in booking_dates]
    )
    rows = demand.forecast(bookings_df, cutoff).collect()
    assert len(rows) == 28
    for row in rows:
        expected = 1 + row.booking_date.weekday() if row.booking_type == "Hotel" else 0
        assert row.forecast == pytest.approx(expected)


def test_forecast_trains_on_full_history(spark):
    cutoff = date(2025, 3, 1)
    train_dates = [cutoff - timedelta(lag) for lag in range(400)]
    busy_mondays = [day for day in train_dates[200:] if day.weekday() == 0] * 5
    bookings_df = create_input_df(
        spark,
        "booking_feed",
        [make_booking(booking_date=day) for day in train_dates + busy_mondays],
    )
    forecast_by_date = dict(
        values(
            demand.forecast(bookings_df, cutoff).where("booking_type = 'Hotel'"),
            "booking_date",
            "forecast",
        )
    )
    assert (
        forecast_by_date[date(2025, 3, 3)] > 2 * forecast_by_date[date(2025, 3, 4)] > 0
    )


def test_last_unbooked_related_hotel_ranks_above_popular_hotel(spark):
    related = [f"related {i:02d}" for i in range(16)]
    stays = [(0, hotel) for hotel in ["favourite"] * 2 + related[:15]]
    stays += [
        (1 + i, name)
        for i, hotel in enumerate(related)
        for name in ("favourite", "favourite", hotel)
    ]
    stays += [(customer_id, "popular") for customer_id in range(100, 130)]
    bookings_df = create_input_df(
        spark,
        "booking_feed",
        [
            make_booking(customer_id=customer_id, hotel_name=hotel)
            for customer_id, hotel in stays
        ],
    )
    recommendations_df = recommendations.recommend(
        recommendations.count_hotel_bookings(bookings_df), places=2
    ).where("customer_id = 0")
    assert values(recommendations_df, "place", "hotel") == [
        (1, related[15]),
        (2, "popular"),
    ]
