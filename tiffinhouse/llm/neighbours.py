"""Euclidean nearest neighbour search using one vantage-point tree per shard (Yianilos, 1993).

Vectors are hash-partitioned into shards by id, so duplicate vectors do not cause skew. A subtree is pruned when its
triangle-inequality lower bound exceeds the current k-th best distance divided by ``relaxation``: 1 gives exact search,
and larger values prune more aggressively.

The trees are written once and never shuffled. Queries are broadcast in blocks of bounded size. Each task maintains a
block's top-k candidates across all the trees it reads, so pruning improves as it goes and it emits at most k rows per
query.

In unstructured high-dimensional data, distances are all similar and little can be pruned, so the search costs about
as much as a brute-force comparison of every query with every vector.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    size,
    try_divide,
    xxhash64,
)

from tiffinhouse.llm.columns import quoted_col
from tiffinhouse.llm.vantage_tree import (
    TopKNeighbors,
    VantageTree,
    build_tree_layout,
    search_tree,
)
from tiffinhouse.operators.partitions import repartition_by_keys
from tiffinhouse.operators.ranking import rank_by_counts, top_k_per_group
from tiffinhouse.sources import files
from tiffinhouse.sources.scratch import materialized, new_scratch_folder

_CANDIDATE_SCHEMA = "query_id long, neighbour_id long, distance double"
_RANKED_SCHEMA = "query_id long, rank int, neighbour_id long, distance double"
# Each row holds an entire tree, so Parquet must check the row group size after every row instead of every 100 or more.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def build_index(
    vectors: DataFrame,
    path: str | None = None,
    shard_rows: int = 8192,
    leaf_size: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Index all valid vectors as a Parquet table with one row per tree of about ``shard_rows`` vectors.

    The table is written to the new directory ``path`` for reuse by later jobs, or by default to shared scratch space.

    Rows are skipped if the id is null or the vector is null, empty, all zeros or has a null or non-finite component.
    Rows are deduplicated by integer id, keeping the smallest vector. No other columns are read.
    """
    valid_df = _select_valid_vectors(vectors, id_col, vector_col)
    n_shards = max(1, math.ceil(vectors.count() / shard_rows))

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        points = _to_matrix(shard)
        order, radii = build_tree_layout(points.astype(float), leaf_size)
        scalar_cols = {
            "dims": np.int32([points.shape[1]]),
            "leaf_size": np.int32([leaf_size]),
        }
        array_cols = {
            "ids": shard["id"].to_numpy()[order],
            "radii": radii,
            "points": points[order].ravel(),
        }
        return pa.table(
            scalar_cols
            | {name: pa.array([values]) for name, values in array_cols.items()}
        )

    point_type = valid_df.schema["vector"].dataType.simpleString()
    schema = f"dims int, leaf_size int, ids array<long>, radii array<double>, points {point_type}"
    sharded_df = repartition_by_keys(
        valid_df.withColumn("shard", pmod(xxhash64("id"), n_shards)), "dims", "shard"
    )
    path = path or new_scratch_folder(vectors.sparkSession, "trees").path
    sharded_df.groupBy("dims", "shard").applyInArrow(
        build_shard_tree, schema
    ).write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path)
    return vectors.sparkSession.read.schema(schema).parquet(files.escape_glob(path))


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = 1.5,
    block_bytes: int = 16 << 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each query.

    The result has ``query_id``, a 1-based ``rank``, ``neighbour_id`` and the exact ``distance``. Ties go to the smaller
    id. Candidates are all indexed vectors with the query's dimension, excluding the query's own id; if there are fewer
    than ``k``, all are returned. Queries are validated as in ``build_index``, and an empty index or query set returns
    no rows. Each distance is at most ``relaxation`` times the true distance at that rank.

    A block holds as many queries, with their top-k candidates, as fit in ``block_bytes``, and at least one. Each block
    requires one scan of the index, and its results are written before the next block is broadcast.
    """
    if relaxation < 1 or k < 1:
        raise ValueError("relaxation and k must be at least 1")
    spark = index.sparkSession
    output_dir = files.ensure_folder(
        spark, new_scratch_folder(spark, "neighbours").path
    )
    for query_ids, points in _iter_query_blocks(
        _select_valid_vectors(queries, id_col, vector_col), k, block_bytes
    ):
        block = spark.sparkContext.broadcast((query_ids, points))
        trees_df = index.filter(col("dims") == points.shape[1])
        candidates_df = trees_df.mapInArrow(
            partial(_search_trees, block=block, k=k, relaxation=relaxation),
            _CANDIDATE_SCHEMA,
        )
        top_k_df = top_k_per_group(
            candidates_df,
            ["query_id"],
            [col("distance"), col("neighbour_id")],
            k,
            "rank",
        )
        top_k_df.write.mode("append").parquet(output_dir)
        block.destroy()
    return spark.read.schema(_RANKED_SCHEMA).parquet(files.escape_glob(output_dir))


def compute_recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were found, or 1 if there are none. Used to tune ``relaxation``."""
    join_keys = ["query_id", "neighbour_id"]
    hits_df = exact_df.select(*join_keys).join(
        approx_df.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return hits_df.agg(
        coalesce(try_divide(count("hit"), count("*")), lit(1.0))
    ).first()[0]


def _select_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    """Filter out invalid vectors and deduplicate by id.

    Single-precision input stays single precision for shuffles and storage. Distances always use double precision.
    """
    df = vectors.select(quoted_col(id_col).cast("long"), quoted_col(vector_col)).toDF(
        "id", "vector"
    )
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", col("vector").cast("array<double>"))
    # Spark orders NaN above infinity, and a null component makes the whole predicate null.
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return (
        df.filter(
            col("id").isNotNull()
            & is_finite
            & exists("vector", lambda value: value != 0)
        )
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dims", size("vector"))
    )


def _iter_query_blocks(
    queries: DataFrame, k: int, block_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's ids and vectors. Blocks are assigned by row number rather than hash, so none can overflow."""
    rows_per_block = greatest(
        floor(block_bytes / (8 * (col("dims") + 1) + 16 * k)), lit(1)
    )
    ranked_df = rank_by_counts(queries, "dims", [], "id", "place", slices=1024)
    with materialized(
        ranked_df.withColumn("block", ceil(col("place") / rows_per_block))
    ) as blocks_df:
        for dims, n_blocks in blocks_df.groupBy("dims").max("block").collect():
            for block_id in range(1, n_blocks + 1):
                table = blocks_df.filter(
                    (col("dims") == dims) & (col("block") == block_id)
                ).toArrow()
                yield table["id"].to_numpy(), _to_matrix(table).astype(float)


def _search_trees(
    batches: Iterator[pa.RecordBatch], block: Broadcast, k: int, relaxation: float
) -> Iterator[pa.RecordBatch]:
    top_k = TopKNeighbors(*block.value, k)
    for batch in batches:
        for row in batch.to_struct_array():
            ids, points, radii = (
                row[name].values.to_numpy() for name in ("ids", "points", "radii")
            )
            tree = VantageTree(
                ids,
                points.reshape(len(ids), -1).astype(float),
                radii,
                row["leaf_size"].as_py(),
            )
            search_tree(tree, top_k, relaxation)
    yield pa.record_batch(top_k.pairs(), ["query_id", "neighbour_id", "distance"])


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
