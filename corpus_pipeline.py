"""Build training shards from raw documents: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Each stage consumes the previous stage's output. Results are materialized to shared storage, so
losing an executor only requires recomputing part of one stage.

All stages handle nulls in any column, empty and very long texts, duplicate rows and empty tables.
Input columns outside the ``documents`` schema are dropped.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, size

from sensorferry.llm.decontamination import find_leaks
from sensorferry.llm.jaccard import jaccard_classes, deduplicate_by_class
from sensorferry.llm.language import identify_language, train_dictionaries
from sensorferry.llm.mixing import damped_weights, mix_sources, source_sizes
from sensorferry.llm.queries import SHARDS
from sensorferry.llm.sharding import assign_shards, storage_sort_key, write_shards
from sensorferry.llm.tables import DOCUMENT_COLUMNS, load
from sensorferry.session import build_session
from sensorferry.storage.folders import materialize


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have an ambiguous language or contain no letters.

    The language model is trained on the input's own labels, so fully unlabelled input yields no
    rows. A null ``lang`` is filled with the predicted language.
    """
    predictions = identify_language(
        docs.select(*DOCUMENT_COLUMNS), train_dictionaries(docs)
    )
    accepted = predictions.filter(~col("rejected")).withColumn(
        "lang", coalesce("lang", "lang_pred")
    )
    return accepted.select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each class."""
    classified = jaccard_classes(docs.select(*DOCUMENT_COLUMNS))
    return deduplicate_by_class(classified).select(*DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ``benchmark`` passage or short item. Empty documents are kept."""
    checked = find_leaks(
        docs.select(*DOCUMENT_COLUMNS), load(spark, sf_dir, "benchmark")
    )
    return checked.filter(size("leaks") + size("short_leaks") == 0).select(
        *DOCUMENT_COLUMNS
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select a mix that downweights large sources and return it in mix order.

    A null source is treated as a separate source.
    """
    mixed = mix_sources(
        docs.select(*DOCUMENT_COLUMNS), damped_weights(source_sizes(docs))
    )
    return mixed.filter("in_mix").orderBy("position").select(*DOCUMENT_COLUMNS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the stored mix into byte-balanced shards, adding ``size``, ``shard`` and ``slot``.

    All rows and their order are preserved, so each shard reflects the source weights.
    """
    sharded = assign_shards(docs, SHARDS, storage_sort_key(docs))
    return sharded.select(*DOCUMENT_COLUMNS, "size", "shard", "slot")


STAGES = [
    ("language_id", keep_clear_languages),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the directory ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
