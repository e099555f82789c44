"""Tests for reports and audits, using small synthetic inputs with hand-computed results."""

from datetime import date, datetime

import pytest

from tests.helpers import assert_same_rows, collect_sorted_rows, write_data_dir
from tiffinhouse.cli import discover_queries

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_data_dir(tmp_path, **tables)
    )


def test_review_insights_count_duplicates_and_drop_unlabelled_reviews_and_unmatched_restaurants(
    run,
):
    reviews = make_records(
        "review_id restaurant_id rating",
        ("a", 7, 1),
        ("a", 7, 2),
        ("b", 7, 2),
        ("c", 7, 5),
        ("d", 9, 5),
    )
    labels = make_records(
        "review_id topic sentiment_label sentiment_score key_issue",
        ("a", "delivery", "negative", -0.5, "late"),
        ("b", "delivery", "negative", -1.0, None),
        ("d", "delivery", "negative", -1.0, "late"),
    )
    restaurants = [{"id": 7, "city": "North,Alpha"}]
    result_df = run(
        "mart_review_insights",
        raw_reviews=reviews,
        review_enriched=labels,
        raw_restaurants=restaurants,
    )
    assert collect_sorted_rows(result_df) == [
        ("North,Alpha", "delivery", "negative", 3, -0.667, 1.67, 2)
    ]


def test_revenue_series_zero_fills_only_months_present_in_data(run):
    orders = make_records(
        "order_date restaurant_city order_status sales_amount",
        (date(2019, 1, 9), "Alpha", "Delivered", 10),
        (MAR, "Alpha", "Cancelled", 99),
        (MAR, "Ombrisal", "Delivered", 7),
    )
    first_month = date(2019, 1, 1)
    expected = [
        ("Alpha", first_month, 10),
        ("Alpha", MAR, 0),
        ("Ombrisal", first_month, 0),
        ("Ombrisal", MAR, 7),
    ]
    assert collect_sorted_rows(run("revenue_series", raw_orders=orders)) == expected


def test_daily_revenue_covers_full_order_date_range_by_default(run):
    days = [date(2026, 12, 31), date(2027, 1, 1), date(2027, 1, 2)]
    orders = make_records(
        "order_date restaurant_city", (days[0], "Alpha"), (days[2], "Alpha")
    )
    assert collect_sorted_rows(
        run("daily_city_revenue", raw_orders=orders), "date_day", "orders"
    ) == list(zip(days, [1, 0, 1]))


def test_segment_revenue_uses_point_in_time_customer_profile(run):
    users = make_records(
        "user_id age monthly_income loaded_at",
        (1, 24, "low", "2025-01-10"),
        (1, 25, "high", "2025-02-10"),
    )
    orders = make_records(
        "user_id order_status sales_amount loaded_at",
        (1, "Delivered", 1, "2025-01-09"),
        (1, "Delivered", 20, "2025-01-10"),
        (1, "Cancelled", 300, "2025-02-09"),
        (1, "Delivered", 4000, "2025-02-10"),
        (2, "Delivered", 5, "2025-02-10"),
    )
    expected = [
        (None, None, 2, 2, 6),
        ("Gen Z", "low", 2, 1, 20),
        ("Millennial", "high", 1, 1, 4000),
    ]
    assert (
        collect_sorted_rows(run("segment_revenue", raw_orders=orders, raw_users=users))
        == expected
    )


def test_late_orders_audit_reports_reason_for_each_skipped_row(run):
    first_load = [(1, "2025-01-01 20:00", "2025-01-02"), (2, None, "2025-01-02")]
    order_timestamps = {
        1: "2025-01-01 20:00",
        3: "2025-01-01 20:00",
        4: "2025-01-01 19:59",
        5: None,
        6: "2025-01-01 20:01",
    }
    second_load = [
        (order_id, timestamp, "2025-01-03")
        for order_id, timestamp in order_timestamps.items()
    ]
    result_df = run(
        "late_orders_audit",
        raw_orders=make_records(
            "order_id order_timestamp loaded_at", *first_load, *second_load
        ),
    )
    assert dict(collect_sorted_rows(result_df, "order_id", "reason")) == {
        1: "known_order",
        3: "at_mark",
        4: "late",
        5: "no_timestamp",
    }
    assert set(collect_sorted_rows(result_df, "mark")) == {(datetime(2025, 1, 1, 20),)}


def test_scorecard_counts_only_latest_records(run):
    orders = make_records(
        "order_id r_id order_status sales_amount delivery_time_min loaded_at",
        (1, 7, "Delivered", 100, 10, "2025-01-01"),
        (2, 7, "Delivered", 200, 30, "2025-01-01"),
        (3, 7, "Delivered", 400, 99, "2025-01-01"),
        (3, 7, "Cancelled", 400, None, "2025-01-02"),
    )
    reviews = make_records(
        "review_id restaurant_id", ("a", 7), ("b", 7), ("c", 7), ("d", 8)
    )
    labels = make_records(
        "review_id sentiment_label topic",
        ("a", "negative", "pricing"),
        ("b", "negative", "delivery"),
    )
    result_df = run(
        "restaurant_scorecard",
        raw_orders=orders,
        raw_reviews=reviews,
        review_enriched=labels,
    )
    assert_same_rows(
        result_df.collect(),
        [(7, 3, 1, 300, 28.0, 3, 2, "delivery"), (8, 0, 0, 0, None, 1, 0, None)],
    )


def test_customer_history_has_one_row_per_change_including_reverts(run):
    days = [datetime(2025, 1, day) for day in (1, 2, 3, 4)]
    users = make_records("user_id age loaded_at", *zip([1] * 4, [30, 30, 31, 30], days))
    actual = collect_sorted_rows(
        run("customer_history", raw_users=users), "valid_from", "valid_to", "age"
    )
    assert actual == [
        (days[0], days[2], 30),
        (days[2], days[3], 31),
        (days[3], None, 30),
    ]


def test_payment_mix_breaks_down_each_month_by_payment_method(run):
    orders = make_records(
        "order_id order_date payment_method order_status subtotal discount sales_amount",
        (1, JAN, "Cash", "Delivered", 100, 10, 95),
        (2, JAN, "Cash", "Cancelled", 50, 0, 50),
        (3, JAN, "Cash", "Delivered", 100, 30, 75),
        (4, JAN, "Card", "Delivered", 10, 0, 12),
        (5, FEB, "Card", "Refunded", 10, 0, 12),
    )
    assert collect_sorted_rows(run("payment_mix", raw_orders=orders)) == [
        (JAN, "Card", 1, 0.0, 12, 0, 0.25),
        (JAN, "Cash", 3, 0.3333, 170, 40, 0.75),
        (FEB, "Card", 1, 0.0, 0, 0, 1.0),
    ]


def test_amount_reconciliation_reports_mismatches_with_difference(run):
    orders = make_records(
        "order_id subtotal discount delivery_fee gst sales_amount",
        (1, 100, 10, 5, 4, 99),
        (2, 100, None, None, None, 100),
        (3, 100, 10, 5, 4, 109),
        (4, 100, 0, 0, 0, None),
    )
    assert collect_sorted_rows(run("reconcile_order_amounts", raw_orders=orders)) == [
        (3, 109, 99, 10),
        (4, None, 100, None),
    ]


def test_menu_price_audit_checks_order_lines_against_menu_price_range(run):
    menu = make_records(
        "r_id f_id price", (7, "soup", 10), (7, "soup", 12), (8, "tea", 1)
    )
    order_lines = make_records(
        "r_id f_id price quantity",
        (7, "soup", 9, 1),
        (7, "soup", 11, 1),
        (7, "soup", 15, 2),
        (7, "tea", 1, 1),
    )
    assert collect_sorted_rows(
        run("menu_price_audit", raw_order_items=order_lines, raw_menu=menu)
    ) == [(7, 4, 1, 1, 1, 6)]


def test_load_volume_report_flags_missed_load_but_not_low_volume_weekday(run):
    monday_counts = {"2025-01-06": 100, "2025-01-13": 120, "2025-01-27": 70}
    orders = [
        {"loaded_at": day} for day, count in monday_counts.items() for _ in range(count)
    ]
    result_df = run("load_volume_report", raw_orders=orders)
    assert result_df.count() == 22
    assert collect_sorted_rows(result_df.filter("unusual")) == [
        ("raw_orders", date(2025, 1, 20), 0, 110.0, True)
    ]
