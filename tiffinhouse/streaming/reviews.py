"""Label reviews as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tiffinhouse.enrichment.classifiers import Classifier
from tiffinhouse.enrichment.job import CALL_TABLE, LABEL_TABLE, label_backlog
from tiffinhouse.sources.warehouse import Warehouse
from tiffinhouse.streaming.sinks import for_each_batch


def label_review_stream(
    reviews: DataFrame,
    warehouse: Warehouse,
    classifier: Classifier,
    max_attempts: int | None = None,
) -> DataStreamWriter:
    """Run the labelling job on each micro-batch.

    The label table and the call log are the only state. A redelivered review is never labelled
    twice. If it is still unlabelled, it is retried, with no attempt limit by default.
    """

    def label_batch(batch_df: DataFrame, batch_tag: str) -> None:
        label_backlog(
            warehouse,
            batch_df,
            classifier,
            max_attempts=max_attempts,
            run_id=batch_tag,
            few_reviews=True,
        )

    incoming_reviews = reviews.select("review_id", "comment", "loaded_at")
    return for_each_batch(
        incoming_reviews, warehouse, [LABEL_TABLE, CALL_TABLE], label_batch
    )
