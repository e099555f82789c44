"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.sources import files


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tiffinhouse-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> files.ManagedFolder:
    """Return a uniquely named directory under the scratch root."""
    return files.ManagedFolder(spark, get_scratch_root(spark), f"tiffinhouse-{purpose}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in shared scratch storage and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so a later join broadcasts the result if it is small enough and shuffles it otherwise.
    """
    return _write_and_read(rows, new_scratch_folder(rows.sparkSession, "step").path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch files when the ``with`` block exits."""
    folder = new_scratch_folder(rows.sparkSession, "step")
    try:
        yield _write_and_read(rows, folder.path)
    finally:
        folder.discard()


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(path))
