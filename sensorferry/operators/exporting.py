"""Filter a cluster's documents for export, and union dumps."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sensorferry.functions.columns import evaluate_once
from sensorferry.functions.json_text import parse_object
from sensorferry.functions.times import at, instant
from sensorferry.schema import FIELDS, TEXT, build_schema


def filter_by_index_pattern(documents: DataFrame, pattern: str) -> DataFrame:
    """Keep documents whose ``hit_index`` contains a match for the regular expression."""
    return documents.filter(col("hit_index").rlike(pattern))


def filter_documents_since(documents: DataFrame, start: datetime) -> DataFrame:
    """Keep documents whose JSON body has a ``utctime`` at or after ``start``.

    Like a range query, this honours offsets and never matches a missing or malformed timestamp.
    """
    with_raw_time = evaluate_once(
        documents, stated=parse_object("body", build_schema(utctime=TEXT))["utctime"]
    )
    with_instant = evaluate_once(with_raw_time, instant=instant("stated", "utc"))
    return with_instant.filter(col("instant") >= at(start)).select(*documents.columns)


def union_dumps(dumps: Mapping[str, DataFrame]) -> DataFrame:
    """Union raw hits by column name, recording their key in ``dumps`` as ``origin``.

    Fields missing from a dump are filled with null. Rows are not deduplicated.
    """

    def align_schema(origin: str, hits: DataFrame) -> DataFrame:
        missing_columns = {
            name: lit(None).cast(TEXT) for name in FIELDS if name not in hits.columns
        }
        return hits.withColumns(missing_columns).select(
            lit(origin).alias("origin"), "file_name", *FIELDS
        )

    return reduce(
        DataFrame.unionByName, (align_schema(*dump) for dump in dumps.items())
    )
