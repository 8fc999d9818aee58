"""Read the Parquet tables in a corpus directory with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from sensorferry.sources.tables import table_location

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def load(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read the table ``table_name`` from ``tables_dir``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_location(tables_dir, table_name)
    )
