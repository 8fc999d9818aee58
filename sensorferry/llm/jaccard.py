"""Near-duplicate detection with a self-join on the Jaccard similarity of word shingles.

Exact duplicates are collapsed first. An LSH forest generates candidate groups from the distinct
texts, the groups are verified exactly, and the connected components of the links form the classes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, size, struct

from sensorferry.llm.components import connected_components
from sensorferry.llm.frames import (
    broadcast_if_small,
    digest_of,
    join_lookup,
    unique_column_names,
    text_or_empty,
)
from sensorferry.llm.lsh_forest import Forest
from sensorferry.llm.verification import verify_groups
from sensorferry.storage.folders import materialize


def jaccard_classes(
    docs_df: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    forest: Forest = Forest(),
) -> DataFrame:
    """Cluster rows by their full ``text``, adding ``class_id``, ``n_links`` and ``is_first``.

    Two rows are linked if their shingle sets have a similarity of at least ``threshold``. There are
    no false positives, and a pair exactly at the threshold is found with probability ``recall``.
    ``n_links`` counts the other rows linked to a row. A class is a connected component, identified
    by its smallest ``doc_id``; ``is_first`` marks that row.

    Words are case-folded and punctuation is ignored. A text with too few words forms one shingle,
    and a text with no words matches only exact duplicates; null is treated as empty. Null ids sort
    last, so ``class_id`` is null only if the class has no other id. Ties on id are broken by text
    digest, and duplicate rows are linked to each other and get identical results. Existing columns
    are preserved unless an output column has the same name. Empty input returns an empty result.
    """
    text = text_or_empty()
    hashed_df = docs_df.select(
        "doc_id", text.alias("text"), digest_of(text).alias("digest")
    )
    signatures_df = hashed_df.withColumn(
        "signature", forest.signature(col("text"), shingle_words)
    )
    distinct_df = signatures_df.groupBy("digest", "signature").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    distinct_df = materialize(
        distinct_df.withColumn("node", _node_key(col("digest"))), "distinct-texts"
    )

    groups_df = forest.candidate_groups(distinct_df, threshold, recall)
    candidate_nodes_df = materialize(
        distinct_df.join(groups_df, "digest").select("node", "copies", "groups"),
        "wanted",
    )
    candidate_texts_df = hashed_df.select(
        _node_key(col("digest")).alias("node"), "text"
    ).join(broadcast_if_small(candidate_nodes_df, 112 + 8 * size("groups")), "node")
    candidates_df = materialize(
        candidate_texts_df.dropDuplicates(["node"]), "candidates"
    )
    edges_df = materialize(
        verify_groups(candidates_df, threshold, shingle_words), "links"
    )

    exact_duplicates_df = distinct_df.filter(col("copies") > 1)
    edges_by_digest = (
        edges_df.union(exact_duplicates_df.select("node", "node", col("copies") - 1))
        .union(connected_components(edges_df).withColumn("links", lit(0)))
        .groupBy("node.digest")
    )
    digest_col, root_col, count_col = unique_column_names(
        docs_df, "digest", "root", "count"
    )
    classes_df = edges_by_digest.agg(F.min("root"), F.sum("links")).toDF(
        digest_col, root_col, count_col
    )
    keyed_df = docs_df.withColumn(digest_col, digest_of(text_or_empty()))
    joined_df = join_lookup(
        keyed_df, materialize(classes_df, "classes"), digest_col, 112
    )
    representative = coalesce(root_col, _node_key(col(digest_col)))
    output_cols = {
        "class_id": representative["doc_id"],
        "n_links": coalesce(count_col, lit(0)),
        "is_first": representative == _node_key(col(digest_col)),
    }
    return joined_df.withColumns(output_cols).drop(digest_col, root_col, count_col)


def deduplicate_by_class(classified_df: DataFrame) -> DataFrame:
    """Return exactly one ``is_first`` row per class from the output of :func:`jaccard_classes`."""
    representatives_df = classified_df.filter("is_first")
    duplicate_ids_df = classified_df.groupBy("doc_id").count().filter(col("count") > 1)
    # Unique ids rule out duplicate rows, which avoids shuffling every text.
    return (
        representatives_df
        if duplicate_ids_df.isEmpty()
        else _drop_duplicate_docs(representatives_df)
    )


def _drop_duplicate_docs(df: DataFrame) -> DataFrame:
    (digest_col,) = unique_column_names(df, "digest")
    keyed_df = df.withColumn(digest_col, digest_of(text_or_empty()))
    return keyed_df.dropDuplicates(["doc_id", digest_col]).drop(digest_col)


def _node_key(digest: Column) -> Column:
    """Build a sortable key that identifies a row even when ids are null or duplicated."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", digest.alias("digest"))
