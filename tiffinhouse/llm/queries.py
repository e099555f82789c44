"""Entry points that run the corpus operators on a data directory's ``documents``, ``labels`` and ``embeddings``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, lit, sha2

from tiffinhouse.llm import (
    bpe,
    licences,
    line_dedup,
    mixing,
    neighbours,
    repetition,
    sharding,
    simhash,
)
from tiffinhouse.llm.bpe_vocabulary import load_vocabulary
from tiffinhouse.llm.columns import sanitized_text
from tiffinhouse.llm.quality_classifier import score_quality, train_quality
from tiffinhouse.llm.toxicity import score_toxicity, train_toxicity
from tiffinhouse.operators.ranking import rank_by_counts
from tiffinhouse.sources import files
from tiffinhouse.sources.scratch import materialize, new_scratch_folder

LINE_DEDUP_RULES = line_dedup.LineDedupRules(min_chars=20, min_docs=3, keep="largest")
SIMHASH_SETTINGS = simhash.SimHashSettings(shingle_words=3, max_distance=3, seed=42)
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(
        files.escape_glob(files.join(data_dir, f"{name}.parquet"))
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score every document for toxicity, using a classifier trained without the 20% holdout set."""
    docs = _read_texts(spark, data_dir)
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return _to_predictions(score_toxicity(docs, model), threshold)


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document for quality, using a classifier trained without the 20% holdout set."""
    docs = _read_texts(spark, data_dir)
    model = train_quality(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return _to_predictions(score_quality(docs, model), threshold)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licences it matches in full or contains a notice for."""
    return licences.scan_licences(_read_texts(spark, data_dir))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries_df = vectors.filter(col("vec_id") % query_every == 0)
    neighbours_df = neighbours.nearest_neighbours(
        neighbours.build_index(vectors), queries_df, k
    )
    return neighbours_df.withColumnsRenamed(
        {"neighbour_id": "vec_id", "distance": "score"}
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    return tokenise(_read_texts(spark, data_dir), tokenizer_dir).drop("packed_ids")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``LINE_DEDUP_RULES`` and return each document's total and dropped line counts and cleaned-text digest."""
    deduped_df = line_dedup.drop_repeated_lines(
        _read_texts(spark, data_dir), LINE_DEDUP_RULES, with_counts=True
    )
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(sanitized_text("text"), 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component of near duplicates."""
    groups_df = simhash.find_near_duplicates(
        _read_texts(spark, data_dir), SIMHASH_SETTINGS
    )
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality rules."""
    return repetition.measure_repetition(_read_texts(spark, data_dir)).drop("text")


def shard_manifest(
    spark: SparkSession, data_dir: str, n_shards: int = 24, map_dir: str | None = None
) -> DataFrame:
    """Return each document's size, checksum, shard and ``slot``, its contiguous 0-based position within the shard.

    ``law`` records that shards are balanced by bytes. A document's shard therefore comes from the stored slot map, not
    from its id, and ``grown_shard``, its shard if one more were added, is null until the map is updated.
    """
    docs = _read_texts(spark, data_dir)
    slot_map = sharding.balance_shards(
        docs, n_shards, map_dir or new_scratch_folder(spark, "slot-map").path
    )
    manifest_df = sharding.assign_shards(docs, slot_map).select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(sanitized_text("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "virtual_slot",
    )
    return rank_by_counts(
        materialize(manifest_df), "shard", [], "doc_id", "place", slices=1024
    ).select(
        *manifest_df.drop("virtual_slot").columns,
        (col("place") - 1).alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's word count and target, and its sampled words and copies."""
    sizes_df = word_counts(read_corpus_table(spark, data_dir, "documents"))
    copies_df = mixing.count_copies(sizes_df, plan_source_mix(sizes_df, col("size")))
    sampled_size = (col("size") * col("copies")).alias("taken")
    return copies_df.select(
        "doc_id", "size", "source_size", "target", sampled_size, "copies"
    )


def word_counts(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` in words, so that planning a mix scans the text only once."""
    return materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )


def plan_source_mix(docs: DataFrame, size: Column) -> DataFrame:
    """Plan a corpus-sized mix with ``SOURCE_WEIGHTS`` assigned round-robin and at most three repeats per source."""
    sources = mixing.assign_weights_round_robin(
        mixing.compute_source_sizes(docs, size), SOURCE_WEIGHTS
    )
    return mixing.choose_seeds(
        docs, mixing.plan_mix(sources, budget_share=1.0, max_repeats=3), size
    )


def tokenise(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed token ids and digests, using ``TOKENIZER_FILE`` in ``tokenizer_dir`` (default $TOKENIZER_DIR)."""
    vocabulary = load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return bpe.encode_and_decode(docs, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _to_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
