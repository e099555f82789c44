"""Mix sources to target weights by upsampling and downsampling their documents.

Token counts are summed per source, and each source is assigned a target size, which determines its sampling rate. Each
document is emitted floor(rate) times, plus once more with probability equal to the fractional part of the rate. The
per-source table stays in Spark, so it scales to one source per web host. A null source is treated as its own source.

Independent sampling can leave a source with few documents far from its target. ``choose_seeds`` therefore evaluates
several seeds using only the document sizes and picks the best one for each source.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tiffinhouse.functions.columns import unique_column_name
from tiffinhouse.llm.columns import quoted_col, sanitized_text
from tiffinhouse.operators.joins import salted_join
from tiffinhouse.sources.scratch import materialize

_PLAN_FIELDS = ("source_size", "target", "rate")
# ``monotonically_increasing_id`` stores the row number within a partition in its lowest 33 bits.
_ROW_BITS = 33


def word_count(text_col: str = "text") -> Column:
    """Count the words in the full text, splitting on ASCII whitespace. Null text counts as 0."""
    return regexp_count(sanitized_text(text_col), lit(r"\S+")).cast("long")


def compute_source_sizes(
    docs: DataFrame, size: Column, source_col: str = "source"
) -> DataFrame:
    """Return a materialized DataFrame of ``source`` and ``source_size``, the source's total words or tokens."""
    by_source = docs.groupBy(quoted_col(source_col).cast("string").alias("source"))
    return materialize(
        by_source.agg(coalesce(F.sum(size), lit(0)).alias("source_size"))
    )


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add a ``weight`` column by cycling through ``weights``, with sources in code point order and nulls last."""
    sorted_df = sources.orderBy(asc_nulls_last("source"))
    indexed_df = materialize(
        sorted_df.withColumn("mark", monotonically_increasing_id())
    )
    partition_id = shiftright("mark", _ROW_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
        )
    )
    row_index = lit(offsets)[partition_id] + col("mark") % (1 << _ROW_BITS)
    return indexed_df.withColumn(
        "weight", lit(list(weights))[(row_index % len(weights)).cast("int")]
    ).drop("mark")


def plan_mix(
    sources: DataFrame, budget_share: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Add ``target`` and ``rate`` to a DataFrame with one row of ``source``, ``source_size`` and ``weight`` per source.

    The budget, ``budget_share`` times the total size, is allocated in proportion to weight. Each target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed to the other sources until none exceeds
    its cap. A source with zero size, or with a null or non-positive weight, gets a target and rate of 0.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size").cast("double") * max_repeats
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        agg_exprs = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        total_size, capped_size, uncapped_weight = (
            value or 0 for value in sources.agg(*agg_exprs).first()
        )
        if not uncapped_weight or (
            next_scale := (budget_share * total_size - capped_size) / uncapped_weight
        ) <= scale * (1 + 1e-12):
            break
        scale = next_scale
    target = least(cap, weight * scale)
    return sources.withColumns(
        {
            "target": target,
            "rate": coalesce(try_divide(target, "source_size"), lit(0.0)),
        }
    )


def choose_seeds(
    docs: DataFrame,
    plan: DataFrame,
    size: Column,
    seeds: Sequence[int] = range(32),
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add to a plan the ``seed`` whose sample is closest to each source's target. Ties go to the smallest seed.

    All ``seeds`` are evaluated in one aggregation, with partial aggregation before the shuffle. In a source with many
    documents, the choice barely affects any document's sampling probability. A document that makes up a large part of
    its source gets its extra copy only if that reduces the error. A source with no documents gets a null seed, and a
    null size counts as 0.
    """
    sizes_df = docs.select(
        quoted_col(id_col).alias("id"),
        quoted_col(source_col).alias("source"),
        size.alias("size"),
    )
    joined_df, plan_col = _join_plan(sizes_df, plan, "source", seeds[0])
    rate = col(plan_col)["rate"]
    target = F.max(col(plan_col)["target"])

    def evaluate_seed(seed: Column) -> Column:
        sampled_size = coalesce(
            F.sum(col("size") * _sample_copy_count(rate, "id", seed)), lit(0)
        )
        return struct(F.abs(sampled_size - target).alias("miss"), seed.alias("seed"))

    best_seed = array_min(array(*(evaluate_seed(lit(seed)) for seed in seeds)))["seed"]
    seeds_df = joined_df.groupBy(col("source").cast("string").alias("drawn")).agg(
        best_seed.alias("seed")
    )
    return (
        plan.drop("seed")
        .join(seeds_df, col("source").eqNullSafe(col("drawn")), "left")
        .drop("drawn")
    )


def count_copies(
    docs: DataFrame,
    plan: DataFrame,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add to each row its source's ``source_size``, ``target`` and ``rate``, and its number of ``copies`` in the mix.

    Sampling hashes the id with the source's seed from the plan, falling back to ``seed``. Results are therefore
    deterministic across runs and identical for rows with the same id and source, including nulls. Rows whose source is
    missing from the plan get nulls and zero copies. The text is not read, so its length is irrelevant. Existing columns
    with these four names are overwritten, and empty input produces empty output.
    """
    joined_df, plan_col = _join_plan(docs, plan, source_col, seed)
    fields = {name: col(plan_col)[name] for name in _PLAN_FIELDS}
    return joined_df.withColumns(
        {
            **fields,
            "copies": _sample_copy_count(fields["rate"], id_col, col(plan_col)["seed"]),
        }
    ).drop(plan_col)


def mix_sources(
    docs: DataFrame,
    plan: DataFrame,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return the mixed dataset: each row, unchanged, repeated the number of times given by ``count_copies``."""
    joined_df, plan_col = _join_plan(docs, plan, source_col, seed)
    copies = _sample_copy_count(col(plan_col)["rate"], id_col, col(plan_col)["seed"])
    return joined_df.withColumn(
        plan_col, explode(array_repeat(lit(True), copies))
    ).drop(plan_col)


def _join_plan(
    docs: DataFrame, plan: DataFrame, source_col: str, seed: int
) -> tuple[DataFrame, str]:
    """Left-join the plan as a struct column, and return the joined DataFrame and that column's name.

    Spark broadcasts the plan if it is known to be small. Otherwise, the rows of large sources are salted.
    """

    def null_safe_key(source: Column) -> Column:
        return coalesce(concat(lit("="), source.cast("string")), lit(""))

    join_key = unique_column_name(docs.columns, "source")
    plan_col = unique_column_name(docs.columns, "plan")
    source_seed = coalesce("seed", lit(seed)) if "seed" in plan.columns else lit(seed)
    plan_struct = struct(*_PLAN_FIELDS, source_seed.alias("seed"))
    lookup_df = materialize(
        plan.select(
            null_safe_key(col("source")).alias(join_key), plan_struct.alias(plan_col)
        )
    )
    return (
        salted_join(
            docs.withColumn(join_key, null_safe_key(quoted_col(source_col))),
            lookup_df,
            join_key,
            "left",
        ).drop(join_key),
        plan_col,
    )


def _sample_copy_count(rate: Column, id_col: str, seed: Column) -> Column:
    uniform = shiftrightunsigned(
        xxhash64(quoted_col(id_col), seed.cast("int")), 11
    ) / float(1 << 53)
    return coalesce(floor(rate) + (uniform < rate % 1).cast("int"), lit(0)).cast("int")
