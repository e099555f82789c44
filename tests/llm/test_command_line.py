"""Tests for running a corpus operator from the command line."""

import pytest
from pyspark.errors import AnalysisException

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import make_df, make_random_text
from tiffinhouse.llm.__main__ import main


def test_writes_result_and_does_not_overwrite_existing_output(spark, tmp_path):
    make_df(spark, [(1, make_random_text(30, 1)), (2, "too short")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    argv = ["repetition_report", str(tmp_path), str(tmp_path / "report")]
    main(argv)
    with pytest.raises(AnalysisException):
        main(argv)
    assert collect_sorted_rows(spark.read.parquet(argv[-1]), "doc_id", "kept") == [
        (1, True),
        (2, False),
    ]
