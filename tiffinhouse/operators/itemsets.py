"""Level-wise mining of frequent itemsets up to a maximum size.

MLlib's FP-growth has no size limit: three orders that share 40 dishes would make it enumerate 2^40 itemsets.
Here only frequent itemsets are extended, only through frequent pairs, and only up to the requested size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
)

from tiffinhouse.functions.columns import with_pushdown_barrier
from tiffinhouse.operators.joins import salted_join
from tiffinhouse.operators.partitions import repartition_by_keys
from tiffinhouse.operators.tally import union_all
from tiffinhouse.sources.scratch import materialize, materialized

# Baskets are split into stripes of this many items, so that a large basket is expanded by several tasks.
_ITEMS_PER_STRIPE = 32


def find_frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_baskets: int,
    inverse_min_support: int,
    max_size: int,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` items in at least ``min_baskets`` baskets, with support >= ``1 / inverse_min_support``.

    Returns the sorted ``items``, the number of ``baskets`` that contain them all, and ``lift``: the ratio of
    their observed co-occurrence to that expected if they were independent.
    """
    basket_items_df = (
        df.select(col(basket_col).alias("basket"), col(item_col).alias("item"))
        .dropna()
        .distinct()
    )
    with materialized(basket_items_df) as materialized_df:
        basket_count = materialized_df.select("basket").distinct().count()
        is_frequent = (col("baskets") >= min_baskets) & (
            col("baskets") * inverse_min_support >= basket_count
        )
        frequent_items_df = materialize(
            materialized_df.groupBy("item")
            .agg(count("*").alias("baskets"))
            .filter(is_frequent)
        )
        baskets_df = materialize(
            _deduplicate_baskets(
                materialized_df.join(frequent_items_df, "item", "left_semi")
            )
        )

    def find_frequent_extensions(prefixes_df: DataFrame) -> DataFrame:
        candidates_df = prefixes_df.withColumn("item", explode("rest"))
        counts_df = (
            candidates_df.groupBy("items", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(is_frequent)
        )
        return materialize(
            counts_df.select(
                array_append("items", col("item")).alias("items"), "baskets"
            )
        )

    prefixes_df = build_initial_prefixes(baskets_df)
    level_dfs = [find_frequent_extensions(prefixes_df)]
    pairs_df = level_dfs[0].selectExpr("items[0] AS last", "items[1] AS partner")
    adjacency_df = materialize(
        pairs_df.groupBy("last").agg(collect_list("partner").alias("partners"))
    )
    prefixes_df = _prune_by_frequent_pairs(prefixes_df, adjacency_df)
    for _ in range(3, max_size + 1):
        prefixes_df = _prune_by_frequent_pairs(
            _extend_prefixes(repartition_by_keys(prefixes_df, "items", "rest")),
            adjacency_df,
        ).join(level_dfs[-1], "items", "left_semi")
        level_dfs.append(find_frequent_extensions(prefixes_df))
    return _with_lift(union_all(level_dfs), frequent_items_df, basket_count)


def build_initial_prefixes(baskets_df: DataFrame) -> DataFrame:
    """Expand baskets into one-item prefixes (``items``) and their suffixes (``rest``). Large baskets span many tasks."""
    stripes_df = baskets_df.withColumn(
        "start", expr(f"explode(sequence(1, size(rest) - 1, {_ITEMS_PER_STRIPE}))")
    )
    positions = expr(
        f"explode(sequence(start, least(start + {_ITEMS_PER_STRIPE}, size(rest)) - 1))"
    )
    positions_df = repartition_by_keys(stripes_df, "rest", "start").withColumn(
        "place", positions
    )
    return positions_df.selectExpr(
        "slice(rest, place, 1) AS items",
        "slice(rest, place + 1, size(rest)) AS rest",
        "baskets",
    )


def _deduplicate_baskets(frequent_basket_items_df: DataFrame) -> DataFrame:
    """Collapse identical baskets into one row, with the sorted items in ``rest`` and their count in ``baskets``.

    The number of frequent items is at most ``inverse_min_support`` times the mean basket size, which bounds
    each array regardless of the size of the original basket.
    """
    return (
        frequent_basket_items_df.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .filter(size("rest") > 1)
        .groupBy("rest")
        .agg(count("*").alias("baskets"))
    )


def _extend_prefixes(prefixes_df: DataFrame) -> DataFrame:
    """Emit one row per item in ``rest``, appending it to ``items`` and keeping the later items as the new suffix."""
    return prefixes_df.select("*", posexplode("rest").alias("place", "item")).select(
        array_append("items", col("item")).alias("items"),
        F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        "baskets",
    )


def _prune_by_frequent_pairs(
    prefixes_df: DataFrame, adjacency_df: DataFrame
) -> DataFrame:
    """Prune ``rest`` to items that form a frequent pair with the prefix's last item, and materialize the non-empty rows."""
    joined_df = salted_join(
        prefixes_df.withColumn("last", element_at("items", -1)),
        adjacency_df,
        "last",
        unique=True,
    )
    pruned_df = joined_df.select(
        "items",
        with_pushdown_barrier(array_intersect("rest", "partners")).alias("rest"),
        "baskets",
    )
    return materialize(pruned_df.filter(size("rest") > 0))


def _with_lift(
    itemsets_df: DataFrame, frequent_items_df: DataFrame, basket_count: int
) -> DataFrame:
    # Multiply in sorted order so that the floating-point result is deterministic across runs.
    item_supports = sort_array(
        collect_list(try_divide("item_baskets", lit(basket_count)))
    )
    expected_count = aggregate(
        "shares", lit(float(basket_count)), lambda acc, support: acc * support
    )
    return (
        itemsets_df.withColumn("item", explode("items"))
        .join(frequent_items_df.withColumnRenamed("baskets", "item_baskets"), "item")
        .groupBy("items", "baskets")
        .agg(item_supports.alias("shares"))
        .select("items", "baskets", (col("baskets") / expected_count).alias("lift"))
    )
