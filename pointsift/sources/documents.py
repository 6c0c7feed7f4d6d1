"""Documents: one document per row of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOC_COLUMNS = ("doc_id", "file_name", "line_no", "text")


def read_doc_table(spark: SparkSession, path: str) -> DataFrame:
    """Documents from a Parquet table ``doc_id, file_name, line_no, text``.

    Every row is kept as is: empty, null and repeated texts stay, and a text
    holding line breaks stays one document.
    """
    return spark.read.parquet(path).select(*DOC_COLUMNS)
