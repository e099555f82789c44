"""Tests that sketch-based queries stay within their documented error bounds of the exact results."""

import math

import pytest

from tests.helpers import collect_sorted_rows, get_sample_dir, connect_duckdb
from tiffinhouse.operators.sketches import find_heavy_hitters
from tiffinhouse.quality.queries import approx_column_profile
from tiffinhouse.reports import queries
from tiffinhouse.sqlfiles import expand_sql


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, odd_dir, empty_dir):
    return {"sample": get_sample_dir("sf0.1"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def run_exact_sql(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand_sql(sql)).fetchall()


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_rows = run_exact_sql(
        data_dir,
        """SELECT city, order_hour, list(delivery_time_min ORDER BY delivery_time_min) FROM (${city_orders})
           WHERE delivered AND delivery_time_min IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_delivery_sla(spark, data_dir))
    }
    assert len(actual) == len(exact_rows)
    for city, hour, delivery_times in exact_rows:
        n_orders, *estimates = actual[city, hour]
        assert n_orders == len(delivery_times) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * n_orders)
            max_rank = math.ceil((quantile + 0.005) * n_orders) + 1
            assert (
                delivery_times[max(min_rank, 1) - 1]
                <= estimate
                <= delivery_times[min(max_rank, n_orders) - 1]
            )


def test_distinct_customer_estimates_are_within_five_percent(spark, data_dir):
    exact_rows = run_exact_sql(
        data_dir,
        """SELECT city, period, count(*), count(DISTINCT user_id)
           FROM (SELECT *, unnest([strftime(month, '%Y-%m'), strftime(month, '%Y'), 'all']) AS period
                 FROM (${city_orders}) WHERE city IS NOT NULL AND month IS NOT NULL AND user_id IS NOT NULL)
           GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_active_customers(spark, data_dir))
    }
    assert actual == {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact_rows
    }


def test_top_dishes_include_all_heavy_hitters_and_exclude_infrequent_dishes(
    spark, data_dir
):
    exact_counts = dict(
        run_exact_sql(
            data_dir,
            "SELECT f_id, count(*) FROM raw_order_items WHERE f_id IS NOT NULL GROUP BY ALL",
        )
    )
    total = sum(exact_counts.values())
    top_dishes = collect_sorted_rows(queries.approx_top_dishes(spark, data_dir))
    assert {dish for dish, count in exact_counts.items() if count >= 0.005 * total} <= {
        dish for dish, _, _ in top_dishes
    }
    for dish, estimate, total_lines in top_dishes:
        assert (
            total_lines == total
            and exact_counts[dish] >= 0.004 * total
            and abs(estimate - exact_counts[dish]) <= 0.001 * total
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 1000 < 5 THEN 'just in' WHEN id % 1000 < 8 THEN 'out' ELSE string(id) END AS value"
    ((value, estimate, total),) = collect_sorted_rows(
        find_heavy_hitters(
            spark.range(10**6).selectExpr(value_expr), "value", 0.005, 0.001
        )
    )
    assert (value, estimate, total) == ("just in", pytest.approx(5000, abs=500), 10**6)


def test_column_profile_has_exact_counts_and_approximate_distinct_counts(
    spark, data_dir
):
    profile = collect_sorted_rows(approx_column_profile(spark, data_dir))
    assert len(profile) == 61
    with connect_duckdb(data_dir) as connection:
        for table_name, column, *actual in profile:
            counts_sql = f'SELECT count(*), count("{column}"), count(DISTINCT "{column}") FROM {table_name}'
            ((n_rows, n_non_null, n_distinct),) = connection.sql(counts_sql).fetchall()
            assert actual == [
                n_rows,
                n_rows - n_non_null,
                pytest.approx(n_distinct, rel=0.05, abs=2 if n_distinct else 0),
            ]
