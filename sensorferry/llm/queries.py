"""Reports that run the operators with production settings on a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from sensorferry.llm.decontamination import find_leaks
from sensorferry.llm.frames import text_or_empty
from sensorferry.llm.jaccard import jaccard_classes
from sensorferry.llm.language import identify_language, train_dictionaries
from sensorferry.llm.licenses import scan_licenses
from sensorferry.llm.mixing import damped_weights, mix_sources, source_sizes
from sensorferry.llm.repeats import remove_repeats
from sensorferry.llm.sharding import assign_shards
from sensorferry.llm.tables import load
from sensorferry.llm.wrappers import extract_text, induce_wrappers

SHARDS = 40
# Notice phrases whose exact matches are counted in the license report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = load(spark, data_dir, "documents").withColumn("held_out", held_out)
    predicted = identify_language(
        docs, train_dictionaries(docs.filter(~col("held_out")))
    )
    return predicted.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's position and inclusion in a mix that downweights large sources."""
    docs = load(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, damped_weights(source_sizes(docs)))


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by size in bytes."""
    docs = load(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    return assign_shards(docs, SHARDS).select(
        *("doc_id", "size", "text_crc32", lit("bytes").alias("law"), "shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate class and number of linked documents."""
    return jaccard_classes(load(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark passage or entire short item, and list the matches."""
    checked = find_leaks(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return checked.select(
        "doc_id",
        (size("leaks") + size("short_leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        array_min("leaks.edits").alias("edits"),
        coalesce(array_max("leaks.coverage"), lit(0.0)).alias("coverage"),
        array_join(col("short_leaks").cast("array<string>"), ",").alias("short_items"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing all duplicate substrings of at least 400 bytes.

    A duplicate passage of over 50 words is kept if it is below that threshold. ``n_passage_bytes``
    counts the bytes in all duplicate passages of over 50 words, whether or not they are removed.
    """
    n_bytes = octet_length(text_or_empty()).cast("long")
    passage_bytes = aggregate(
        "passages", lit(0), lambda acc, x: acc + (x["end"] - x["start"])
    )
    return remove_repeats(load(spark, data_dir, "documents"), min_words=51).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.cast("long").alias("n_passage_bytes"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels, counting exact ``BASE_PHRASES`` matches separately.

    The score is the best notice's similarity, ``1 - edits / len(phrase)``, or 0 if there is none.
    """
    base_matches = F.filter(
        "notices", lambda x: (x["edits"] == 0) & x["phrase"].isin(*BASE_PHRASES)
    )
    scanned = scan_licenses(load(spark, data_dir, "documents")).withColumn(
        "base", base_matches
    )
    similarities = transform("notices", lambda x: 1 - x["edits"] / length(x["phrase"]))
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        _join_labels(col("base.label")).alias("base_labels"),
        _join_labels(col("notices.label")).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = load(spark, data_dir, "pages")
    extracted = extract_text(pages, induce_wrappers(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def _join_labels(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")
