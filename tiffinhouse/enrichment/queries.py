"""Entry points for labelling the reviews in a data folder and reporting on the labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiffinhouse.enrichment.labels import LABEL_FIELDS, count_rule_violations
from tiffinhouse.sources.raw import read_table, read_tables
from tiffinhouse.sources.scratch import materialize
from tiffinhouse.sources.tables import Table
from tiffinhouse.sources.warehouse import Warehouse


def validate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per model, the stored labels that violate the rules the model was given."""
    return count_rule_violations(read_table(spark, data_dir, "review_enriched"))
