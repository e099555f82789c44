"""Size-limited sampling of labelled texts for classifier training."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tiffinhouse.llm.columns import quoted_col, sanitized_text
from tiffinhouse.sources.scratch import materialized


class SampleLimits(NamedTuple):
    """The maximum row count and total text size in bytes of a training sample."""

    max_rows: int
    max_bytes: int


class LabelledTexts(NamedTuple):
    """Untruncated texts and their binary labels (0 or 1)."""

    texts: pa.Array
    labels: np.ndarray


def sample_labelled(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits,
    id_col: str,
    text_col: str,
) -> LabelledTexts:
    """Sample labelled documents in order of id hash until the row or byte limit is reached.

    The sample does not depend on how the tables are partitioned. It is selected by id alone, so the corpus is
    scanned once and its texts are not shuffled. Rows with a null id or a label other than 0 or 1 are excluded, as
    is any single text larger than ``max_bytes``. Duplicate ids are reduced to their maximum label and text.
    """
    sort_keys = [xxhash64("id"), "id"]
    texts = docs.select(
        quoted_col(id_col).alias("id"), sanitized_text(text_col).alias("text")
    )
    sampled_labels = (
        labels.select(
            quoted_col(id_col).alias("id"),
            quoted_col(label_col).try_cast("double").alias("label"),
        )
        .filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(texts.select("id"), "id", "left_semi")
        .orderBy(*sort_keys)
        .limit(limits.max_rows)
    )
    candidates = (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("bytes", octet_length("text"))
        .filter(col("bytes") <= limits.max_bytes)
    )
    with materialized(candidates) as materialized_df:
        cumulative_bytes = materialized_df.select(
            "id", F.sum("bytes").over(Window.orderBy(*sort_keys)).alias("spent")
        )
        within_limit = cumulative_bytes.filter(col("spent") <= limits.max_bytes)
        sample = materialized_df.join(broadcast(within_limit), "id").toArrow()
    sample = sample.sort_by([("spent", "ascending"), ("id", "ascending")])
    return LabelledTexts(sample["text"].combine_chunks(), sample["label"].to_numpy())
