"""Reindex dumped documents, unchanged, into the indices derived from their file names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, lit, md5, when, zeroifnull

from sensorferry.functions.columns import evaluate_once
from sensorferry.functions.file_names import index_of_dump, is_dump
from sensorferry.functions.json_text import is_object, to_single_line
from sensorferry.functions.json_values import identity
from sensorferry.operators.ordered import SLICE, carry_across_slices, preceding_frame
from sensorferry.settings import TRIP_KEY
from sensorferry.storage.folders import materialize

LINES_PER_SLICE = 2**16


def route_by_filename(hits: DataFrame) -> DataFrame:
    """Add a ``target_index`` column derived from each hit's file name."""
    return hits.withColumn("target_index", index_of_dump("file_name"))


def select_sendable_hits(dump: DataFrame) -> DataFrame:
    """Select and route the hits that come from a dump file and have a JSON object body."""
    checked = evaluate_once(dump.filter(is_dump("file_name")), sound=is_object("body"))
    return route_by_filename(checked.filter("sound").drop("sound"))


def index_actions(routed: DataFrame) -> DataFrame:
    """Build one ``index`` action per routed hit, with a deterministic document id.

    The id is a hash of the index, the body and the hit's ``line_no``, or its ``hit_id`` if there is
    no ``line_no`` column. This preserves duplicate hits while keeping reruns idempotent.
    """
    id_column = "line_no" if "line_no" in routed.columns else "hit_id"
    hash_input = concat_ws("\n", "target_index", col(id_column).cast("string"), "body")
    return routed.select(
        lit("index").alias("op_type"),
        "target_index",
        md5(hash_input).alias("doc_id"),
        to_single_line("body").alias("body"),
    )


def union_hits_and_copies(
    hits: DataFrame, copies: DataFrame, key_field: str = TRIP_KEY
) -> DataFrame:
    """Union routed hits (flagged ``dumped``) with target copies, adding ``key`` and ``digest``."""
    source_docs = hits.select(
        "target_index", "line_no", "body", lit(True).alias("dumped")
    )
    target_docs = copies.select(
        col("hit_index").alias("target_index"), "body", lit(False).alias("dumped")
    )
    documents = source_docs.unionByName(target_docs, allowMissingColumns=True)
    with_identity = evaluate_once(documents, identity=identity("body", key_field))
    return with_identity.select(*documents.columns, "identity.*")


def find_undelivered_hits(
    hits: DataFrame, copies: DataFrame, lines_per_slice: int = LINES_PER_SLICE
) -> DataFrame:
    """Return the routed hits missing from the target, matching by content since ids have changed.

    If an index has c copies of a document, the first c matching hits count as delivered. To handle
    skew, duplicate hits are counted per file slice, so one document may make up any share of the
    dump. The copies go in a separate slice that sorts first, and the number of unmatched copies is
    carried forward to later slices.
    """
    is_dumped = col("dumped")
    documents = union_hits_and_copies(hits, copies).withColumn(
        "body", when(is_dumped, col("body"))
    )
    documents = materialize(documents.drop("key"), "document-digests")
    match_keys = ["digest", "target_index"]
    slice_id = when(is_dumped, floor(col("line_no") / lines_per_slice)).otherwise(
        -(2**63)
    )
    with_spare_copies = carry_across_slices(
        documents.withColumn(SLICE, slice_id),
        match_keys,
        {"balance": F.sum(when(is_dumped, -1).otherwise(1))},
        lambda window: {"spare_copies": F.sum("balance").over(preceding_frame(window))},
    )
    row_number = F.row_number().over(
        Window.partitionBy(*match_keys, SLICE).orderBy("line_no")
    )
    ranked = with_spare_copies.filter(is_dumped).withColumn("place", row_number)
    unmatched = ranked.filter(col("place") > zeroifnull("spare_copies"))
    return unmatched.select("target_index", "line_no", "body")
