"""Tests for dimensions, marts and dashboard panels, using a small set of orders with hand-computed results."""

import json
import re
from datetime import date
from itertools import product

import pytest

from tests.helpers import assert_same_rows, collect_sorted_rows, table, write_data_dir
from tiffinhouse import cli
from tiffinhouse.dashboard import extracts, panels, queries
from tiffinhouse.dashboard.selection import Selection, SelectionBatch
from tiffinhouse.models import dimensions, facts, marts
from tiffinhouse.reports.sales import sales_by_restaurant
from tiffinhouse.sources.scratch import materialize

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)

ORDER_FIELDS = "order_timestamp r_id restaurant_city order_status sales_amount customer_rating delivery_time_min".split()
ORDERS = [
    ("2024-01-05 12:10", 10, "North,Alpha", "Delivered", 100, 5, 10),
    ("2024-01-06 12:20", 10, "North,Alpha", "Delivered", 200, 4, 20),
    ("2024-01-07 12:30", 11, "East, Alpha", "Delivered", 301, None, 45),
    ("2024-01-08 12:40", 10, "North,Alpha", "Cancelled", 400, None, None),
    ("2024-01-09 19:00", 10, "North,Alpha", "Refunded", 500, 1, 90),
    ("2024-01-31 23:59", 12, "Beta", "Cancelled", 600, None, None),
    ("2024-03-01 00:00", 99, "Alpha", "Delivered", 700, 3, 30),
    ("2024-03-02 09:00", 12, None, "Delivered", 800, 4, 25),
    ("2024-03-03 10:00", 12, "Beta", "delivered", 900, None, None),
    ("2024-03-04 10:00", 12, "Beta", None, 50, None, None),
]


@pytest.fixture(scope="module")
def fact(spark):
    rows = (dict(zip(ORDER_FIELDS, row), order_date=row[0][:10]) for row in ORDERS)
    return facts.build_order_fact(table(spark, "raw_orders", *rows))


@pytest.fixture(scope="module")
def revenue(fact):
    return marts.city_revenue(fact)


@pytest.fixture(scope="module")
def sla(fact):
    return marts.delivery_sla(fact)


@pytest.fixture(scope="module")
def performance(spark, fact):
    cities = {10: "North,Alpha", 11: "East, Alpha", 12: "Beta", 13: "Gamma,"}
    restaurants_df = table(
        spark,
        "raw_restaurants",
        *({"id": key, "city": city} for key, city in cities.items()),
    )
    return marts.restaurant_performance(
        fact, dimensions.build_restaurant_dimension(restaurants_df)
    )


def test_customer_dimension_accepts_source_file_headers(spark):
    header = "user_id,name,email,Age,Gender,Marital Status,Occupation,Monthly Income,Educational Qualifications"
    segment_by_age = {
        None: "Unknown",
        24: "Gen Z",
        25: "Millennial",
        39: "Millennial",
        40: "Gen X",
        54: "Gen X",
        55: "Boomer",
    }
    users_df = table(
        spark,
        "raw_users",
        *({"age": age, "monthly_income": "None"} for age in segment_by_age),
    ).drop("loaded_at")
    customers_df = dimensions.build_customer_dimension(
        users_df.toDF(*header.split(","), "Family size")
    )
    assert collect_sorted_rows(
        customers_df, "age", "age_segment", "monthly_income"
    ) == [(*pair, "None") for pair in segment_by_age.items()]


def test_date_dimension_covers_every_day_with_full_month_and_day_names(spark):
    days = collect_sorted_rows(dimensions.build_date_dimension(spark))
    assert (len(days), sum(day[-1] for day in days)) == (1096, 312)
    assert days[0] == (JANUARY, 2024, 1, "January", "Monday", False)
    assert days[-5] == (date(2026, 12, 27), 2026, 12, "December", "Sunday", True)


def test_city_revenue(fact, revenue):
    assert [tuple(row) for row in revenue.collect()] == [
        (JANUARY, "Alpha", 5, 3, 0.2, 601, 200.33),
        (JANUARY, "Beta", 1, 0, 1.0, 0, None),
        (MARCH, "Alpha", 1, 1, 0.0, 700, 700.0),
        (MARCH, "Beta", 2, 0, 0.0, 0, None),
    ]
    assert collect_sorted_rows(marts.city_revenue(fact, top_cities=2), "city") == [
        ("Alpha",),
        ("Alpha",),
    ]


def test_delivery_sla(sla):
    assert collect_sorted_rows(sla) == [
        ("Alpha", 0, 1, 30.0, 30.0),
        ("Alpha", 12, 3, 20.0, 40.0),
    ]


def test_restaurant_performance_keeps_unmatched_restaurants_and_omits_those_without_orders(
    performance,
):
    assert collect_sorted_rows(performance.drop("restaurant_name", "cuisine")) == [
        (10, "North,Alpha", 4, 300, 3.33, 40.0),
        (11, "East, Alpha", 1, 301, None, 45.0),
        (12, "Beta", 4, 800, 4.0, 25.0),
        (99, None, 1, 700, 3.0, 30.0),
    ]


def test_restaurant_sales_default_to_zero_without_delivered_amount(spark):
    orders = [
        {"order_status": "Delivered"},
        {"r_id": 7, "order_status": "Delivered", "sales_amount": 5},
        {"r_id": 7},
    ]
    assert collect_sorted_rows(
        sales_by_restaurant(table(spark, "raw_orders", *orders))
    ) == [(None, 1, 0), (7, 2, 5)]


def test_latest_month_is_compared_with_previous_available_month(revenue):
    change_df = panels.latest_month_change(panels.monthly_kpis(revenue)).selectExpr(
        "metric", "round(pct_change, 1)", "trend"
    )
    expected = [
        ("aov", 249.4, "up"),
        ("cancel_pct", -100.0, "up"),
        ("gmv", 16.5, "up"),
        ("orders", -50.0, "down"),
    ]
    assert collect_sorted_rows(change_df) == expected


def test_trend_is_null_for_single_month_or_zero_baseline(revenue):
    def get_trends(selection):
        return dict(
            collect_sorted_rows(
                panels.latest_month_change(panels.monthly_kpis(revenue, selection)),
                "metric",
                "trend",
            )
        )

    assert get_trends(Selection(first_month=MARCH)) == dict.fromkeys(panels.METRICS)
    assert get_trends(Selection(cities=["Beta"])) == {
        "orders": "up",
        "gmv": None,
        "aov": None,
        "cancel_pct": "up",
    }


def test_change_of_exactly_half_a_percent_is_not_flat(spark):
    kpis = [(JANUARY, 200, 1000, 200.0, 200.0), (MARCH, 201, 1004, 199.0, 201.0)]
    change_df = panels.latest_month_change(
        spark.createDataFrame(kpis, ["month", *panels.METRICS])
    )
    expected = {"orders": "up", "gmv": "flat", "aov": "down", "cancel_pct": "down"}
    assert dict(collect_sorted_rows(change_df, "metric", "trend")) == expected


def test_empty_city_filter_matches_no_rows_and_month_filter_does_not_apply_to_sla(
    revenue, sla
):
    empty_selection = Selection(cities=[])
    assert (
        empty_selection.apply(revenue).count()
        == panels.sales_series(revenue, empty_selection).count()
        == 0
    )
    assert collect_sorted_rows(
        panels.hourly_deliveries(sla, revenue, empty_selection)
    ) == [(hour, 0) for hour in range(24)]
    assert Selection(cities=["Alpha"], last_month=JANUARY).apply(sla).count() == 2


def test_delivery_speed_is_weighted_mean_of_hourly_medians(revenue, sla):
    assert collect_sorted_rows(panels.delivery_speeds(sla, revenue)) == [
        ("Alpha", 22.5, 1)
    ]


def test_restaurants_are_filtered_by_city_without_locality_prefix(revenue, performance):
    shares_df = panels.restaurant_shares(
        panels.get_top_restaurants(performance), revenue, Selection(cities=["Alpha"])
    )
    assert collect_sorted_rows(
        shares_df, "revenue_rank", "restaurant_id", "share_pct"
    ) == [(3, 11, 50.1), (4, 10, 49.9)]


def test_panels_read_stored_marts_only_with_stored_flag(
    spark, warehouse, revenue, sla, capsys
):
    warehouse.store("mart_city_revenue", revenue)
    warehouse.store("mart_delivery_sla", sla)
    assert collect_sorted_rows(
        queries.city_delivery_speed(spark, warehouse.folder, stored=True)
    ) == [("Alpha", 22.5, 1)]
    with pytest.raises(FileNotFoundError, match="raw_orders"):
        queries.city_delivery_speed(spark, warehouse.folder)

    command = ["query", "slice_mart", "--data", warehouse.folder, "--stored"]
    assert cli.main([*command, "--city", "Beta", "--first-month", "2024-02"]) == 0
    assert re.findall(r"\|(\d{4}-\d\d)-01\| *(\w+)", capsys.readouterr().out) == [
        ("2024-03", "Beta")
    ]
    with pytest.raises(SystemExit):
        cli.main([*command, "--held-out-from", "2024-01-01"])


def test_selection_batch_matches_individual_selections(
    spark, fact, revenue, sla, performance
):
    inputs = [
        materialize(df)
        for df in (
            revenue,
            sla,
            performance,
            panels.headline_counts(fact, fact, fact, fact),
        )
    ]

    def collect_metrics(selection):
        return (
            panels.all_figures(*inputs, selection)
            .union(panels.change_figures(inputs[0], selection))
            .collect()
        )

    selections = [
        Selection(),
        Selection([]),
        Selection({"Beta"}, last_month=JANUARY),
        Selection(None, ["Beta"], MARCH),
    ]
    expected = [
        (index, *row)
        for index, selection in enumerate(selections)
        for row in collect_metrics(selection)
    ]
    assert_same_rows(collect_metrics(SelectionBatch(selections)), expected)


def test_dashboard_is_computed_for_every_city_and_year(spark, tmp_path):
    orders = [
        dict(zip(ORDER_FIELDS, row), order_date=row[0][:10])
        for row in [*ORDERS, ("2025-01-01 10:00", *ORDERS[0][1:])]
    ]
    actual = collect_sorted_rows(
        queries.dashboard_selections(spark, write_data_dir(tmp_path, raw_orders=orders))
    )
    values = {row[:-1]: row[-1] for row in actual}
    assert {row[:2] for row in actual} == set(
        product([None, "Alpha", "Beta"], [None, 2024, 2025])
    )
    assert {row[2] for row in actual if row[:2] == ("Beta", 2025)} == {
        "totals",
        "hours",
    }
    assert (
        values[None, 2024, "change", "", "orders"],
        values["Alpha", 2025, "change", "", "gmv"],
    ) == (-50.0, None)
    assert (
        values[None, None, "period", "", "gmv"],
        values["Alpha", 2024, "period", "", "gmv"],
    ) == (100.0, 700.0)


def test_extracts_are_sorted_json_arrays_that_reproduce_metrics(
    spark, tmp_path, fact, revenue, sla, performance
):
    output_dir = tmp_path / "new"
    inputs = (revenue, sla, performance, panels.headline_counts(fact, fact, fact, fact))
    extract_dfs = extracts.build_extracts(*inputs)
    expected = panels.all_figures(*inputs).collect()
    for convert_case in (str.upper, str.lower):
        extracts.write_extracts(
            spark,
            {
                name: df.toDF(*map(convert_case, df.columns))
                for name, df in extract_dfs.items()
            },
            str(output_dir),
        )
        assert_same_rows(
            extracts.compute_figures_from_extracts(spark, str(output_dir)).collect(),
            expected,
        )

    monthly_revenue = json.loads((output_dir / "city_revenue.json").read_text())
    restaurants = json.loads((output_dir / "restaurant_performance.json").read_text())
    assert [(row["month"], row["aov"]) for row in monthly_revenue[:2]] == [
        ("2024-01-01", 200.33),
        ("2024-01-01", None),
    ]
    assert [row["revenue"] for row in restaurants] == [800, 700, 301, 300]


def test_missing_extract_raises_and_failed_export_preserves_existing_files(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError, match="city_revenue"):
        extracts.compute_figures_from_extracts(spark, str(tmp_path))
    extracts.write_extracts(
        spark, {"many": spark.range(250_000), "none": spark.range(0)}, str(tmp_path)
    )
    failing_df = spark.range(1).selectExpr(
        "IF(id = 0, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        extracts.write_extracts(
            spark, {"many": spark.range(1), "none": failing_df}, str(tmp_path)
        )
    written = {
        path.name: json.loads(path.read_text()) for path in tmp_path.glob("[!.]*")
    }
    assert written == {
        "many.json": [{"id": i} for i in range(250_000)],
        "none.json": [],
    }
