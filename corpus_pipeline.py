"""From raw documents to token ids: quality rules, line dedup, near-dedup, source mixing and BPE.

Run it as ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``, or through ``spark-submit``. Each stage reads the full
output of the previous one and is checkpointed as Parquet under ``spark.checkpoint.dir`` before the next starts,
so losing an executor only recomputes work from a single stage.

All stages except the last preserve their input columns, regardless of how extra columns are named, and empty input
produces empty output. Texts are never truncated, and a null text is treated as an empty string.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiffinhouse.llm import line_dedup, mixing, queries, repetition, simhash
from tiffinhouse.session import build_session
from tiffinhouse.sources import files, scratch


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty) or too repetitive. Duplicates get the same result."""
    return repetition.drop_repetitive(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines shared by three or more ids only under the largest id. No row is dropped, even if left empty."""
    return line_dedup.drop_repeated_lines(docs, queries.LINE_DEDUP_RULES)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, per near-duplicate cluster. Rows with a null id are always kept."""
    return simhash.drop_near_duplicates(docs, queries.SIMHASH_SETTINGS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources (including null) to their target weights, emitting each row up to three times with its id."""
    return mixing.mix_sources(
        docs, queries.plan_source_mix(queries.word_counts(docs), col("size"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of packed token ids per input row, with digests of the ids and of the decoded text."""
    return queries.tokenise(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in a data folder.

    A stage's table is removed as soon as the next one's is complete, so at most two copies of the corpus are held.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    *preprocessing_stages, (_, final_stage) = STAGES
    for name, stage in preprocessing_stages:
        checkpoint = scratch.new_scratch_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(checkpoint.path)
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = spark.read.parquet(files.escape_glob(checkpoint.path))
        previous_checkpoint = checkpoint
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the tokenised corpus")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
