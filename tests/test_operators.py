"""Tests for the generic operators, checked against brute-force results on small datasets."""

import random
from collections import Counter
from itertools import combinations

import numpy
import pytest

from tests.helpers import assert_same_rows, nulls_first, collect_sorted_rows, settings
from tiffinhouse.functions.numbers import rounded_ratio
from tiffinhouse.operators.itemsets import find_frequent_itemsets
from tiffinhouse.operators.joins import as_of_join, salted_join
from tiffinhouse.operators.percentiles import percentiles_from_counts
from tiffinhouse.operators.ranking import keep_top_groups, rank_by_counts
from tiffinhouse.operators.tally import count_dataframes
from tiffinhouse.operators.versions import get_latest_records, flag_latest_records


def make_random_rows(count: int, *choices: list) -> list[tuple]:
    rng = random.Random(count)
    return [tuple(map(rng.choice, choices)) for _ in range(count)]


def test_latest_record_breaks_ties_by_greatest_value_and_is_flagged_once(spark):
    rows = make_random_rows(
        400, [None, 1, 1, 1, 2, 3, 4], [None, "a", "B"], [None, -1, 5], [1, 2]
    )
    versions_df = spark.createDataFrame(
        rows, "k int, a string, b int, loaded_at int"
    ).repartition(5)
    expected = [
        max((r for r in rows if r[0] == k), key=lambda r: nulls_first((r[3], *r)))
        for k in (1, 2, 3, 4)
    ]
    flagged_df = flag_latest_records(versions_df, "k", "current")

    assert collect_sorted_rows(get_latest_records(versions_df, "k")) == expected
    assert collect_sorted_rows(get_latest_records(versions_df, "k", columns=["b"])) == [
        (k, b) for k, _, b, _ in expected
    ]
    assert collect_sorted_rows(flagged_df.filter("current").drop("current")) == expected
    assert_same_rows(flagged_df.drop("current").collect(), rows)


def test_percentiles_from_counts_match_numpy_on_raw_values(spark):
    rows = make_random_rows(
        600, [None, *range(40)], [None, -5, 0, 10, 11, 30, 45, 10**9]
    ) + [(99, None), (100, 7)]
    counts_df = spark.createDataFrame(rows, "k int, v bigint").groupBy("k", "v").count()
    percents = [0, 25, 50, 90, 99, 100]
    result_df = percentiles_from_counts(
        counts_df, ["k"], "v", "count", {f"p{percent}": percent for percent in percents}
    )
    for key, row_count, *percentiles in result_df.collect():
        values = [v for k, v in rows if k == key and v is not None]
        assert row_count == sum(k == key for k, _ in rows)
        assert percentiles == (
            pytest.approx(list(numpy.percentile(values, percents)))
            if values
            else [None] * 6
        )


def test_rounded_ratio_rounds_exact_halves_away_from_zero(spark):
    pairs = [
        (829, 200),
        (-829, 200),
        (201, 200),
        (1, 3),
        (1, 0),
        (None, 2),
        (2**63 - 1, 2**63 - 1),
    ]
    ratios_df = spark.createDataFrame(pairs, "a bigint, b bigint").select(
        rounded_ratio("a", "b", 2)
    )
    assert [ratio for (ratio,) in ratios_df.collect()] == [
        4.15,
        -4.15,
        1.01,
        0.33,
        None,
        None,
        1.0,
    ]


@pytest.mark.parametrize(
    ("n", "kept"), [(1, "aa"), (2, "aab"), (3, "aab"), (4, "aabd"), (9, "aabcd")]
)
def test_top_groups_break_ties_by_key_and_count_null_key_toward_limit(spark, n, kept):
    rows = [("b", 5), ("a", 2), ("a", 3), (None, 5), ("c", None), ("d", -1)]
    top_df = keep_top_groups(
        spark.createDataFrame(rows, "k string, v int"), "k", "v", n
    )
    assert "".join(key for key, _ in collect_sorted_rows(top_df)) == kept


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_salted_join_matches_unsalted_join(spark, how, key_type):
    def make_df(keys: list, value_col: str):
        df = spark.createDataFrame(
            [(key, index % 2) for index, key in enumerate(keys)],
            f"k int, {value_col} int",
        )
        return df.withColumn("k", df.k.cast(key_type))

    left_df = make_df([None, 1, 3, -7] * 30 + list(range(900)), "a")
    right_df = make_df([None, 2, 3, -8] * 30 + list(range(1, 1800, 2)), "b")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted_rows(
            salted_join(left_df, right_df, "k", how)
        ) == collect_sorted_rows(left_df.join(right_df, "k", how))


def test_as_of_join_uses_latest_state_at_or_before_event_including_null_values(spark):
    events_df = spark.createDataFrame(
        [(1, 0), (1, 1), (1, 2), (1, 9), (2, 9), (None, 9)], "k int, t int"
    )
    changes = [(1, 1, "x"), (1, 3, None), (1, None, "n"), (None, 1, "y")]
    states_df = spark.createDataFrame(changes, "k int, t int, s string")
    expected = [
        (None, 9, None),
        (1, 0, None),
        (1, 1, "x"),
        (1, 2, "x"),
        (1, 9, None),
        (2, 9, None),
    ]
    assert collect_sorted_rows(as_of_join(events_df, states_df, "k", "t")) == expected


def test_ranks_are_consecutive_and_ordered_by_descending_counts(spark):
    rows = [
        (*row, item)
        for item, row in enumerate(
            make_random_rows(900, ["a", "a", "b"], [1, 1, 1, 2, 9], [1, 2])
        )
    ]
    counts_df = spark.createDataFrame(rows, "k string, m int, n int, item int")
    ranked_df = rank_by_counts(counts_df, "k", ["m", "n"], "item", "r")
    for key in "ab":
        actual = collect_sorted_rows(
            ranked_df.filter(ranked_df.k == key), "r", "m", "n"
        )
        expected = sorted((row[1:3] for row in rows if row[0] == key), reverse=True)
        assert actual == [
            (rank, *counts) for rank, counts in enumerate(expected, start=1)
        ]


def test_frequent_itemsets_respect_max_size_when_large_baskets_repeat(spark):
    baskets = [[f"d{n:02}" for n in range(24)]] * 3 + [
        list(row) for row in make_random_rows(200, *[list("abcdefghij")] * 4)
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ] + [(None, "a"), (999, None)]
    counts = Counter(
        s
        for basket in baskets
        for size in (2, 3, 4)
        for s in combinations(sorted(set(basket)), size)
    )
    itemsets_df = find_frequent_itemsets(
        spark.createDataFrame(rows, "basket int, item string"),
        "basket",
        "item",
        3,
        2000,
        4,
    )
    assert {tuple(items): n for items, n, _ in itemsets_df.collect()} == {
        s: n for s, n in counts.items() if n >= 3
    }


def test_count_dataframes_returns_row_for_empty_dataframe(spark):
    labeled_dfs = [
        (("some", 1), spark.range(4)),
        (("none", 2), spark.range(0)),
        (("other", 3), spark.range(2).toDF("x")),
    ]
    expected = [("none", 2, 0, None), ("other", 3, 2, None), ("some", 1, 4, 6)]
    assert (
        collect_sorted_rows(
            count_dataframes(labeled_dfs, "name string, place int", amount="id")
        )
        == expected
    )
