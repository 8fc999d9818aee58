"""Reader for the indices of a live cluster, using sliced scrolls distributed across tasks."""

import json
import math
import re
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema

from sensorferry.cluster import Cluster
from sensorferry.errors import ClusterError, CountMismatchError
from sensorferry.functions.json_reader import JsonReader
from sensorferry.functions.times import instant
from sensorferry.schema import DOCUMENT_SCHEMA
from sensorferry.settings import SCROLL_KEEP_ALIVE, PAGE_SIZE

DOCUMENTS_PER_SLICE = 1_000_000

# Clusters reject scrolls with more slices than this unless configured with a higher limit.
MAX_SLICES = 1_024

_PAGE_FIELDS = ("_scroll_id", "timed_out", "_shards", "hits")


class Page(NamedTuple):
    """A search response: the scroll cursor, total hit count and this page's (id, body) pairs."""

    cursor: str | None
    total: int | None
    hits: list[tuple[str, str]]


def scan_cluster(
    spark: SparkSession,
    cluster: Cluster,
    pattern: str,
    since: datetime | None = None,
    page_size: int = PAGE_SIZE,
    documents_per_slice: int = DOCUMENTS_PER_SLICE,
) -> DataFrame:
    """Read ``hit_id``, ``hit_index`` and the raw ``body`` from the indices matching ``pattern``.

    ``since`` is a lower bound on ``utctime`` that is pushed down to the cluster. Every action on
    the result reads from the cluster again.
    """
    index_stats = json.loads(
        cluster.call("GET", "/_cat/indices?format=json&h=index,docs.count")
    )
    doc_counts = {
        entry["index"]: int(entry["docs.count"] or 0) for entry in index_stats
    }
    slice_counts = [
        (index, min(max(math.ceil(doc_count / documents_per_slice), 1), MAX_SLICES))
        for index, doc_count in doc_counts.items()
        if re.search(pattern, index)
    ]
    query = _from(since) if since else {"match_all": {}}
    search_body = {"query": query, "size": page_size, "sort": ["_doc"]}

    def read_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slice_spec in batch.to_pylist():
                yield from _scroll_slice(cluster, search_body, **slice_spec)

    indices_df = spark.createDataFrame(
        slice_counts, "index string, slices int"
    ).coalesce(1)
    slices_df = indices_df.withColumn(
        "slice_no", explode(sequence(lit(0), col("slices") - 1))
    )
    num_partitions = min(
        sum(slices for _, slices in slice_counts) or 1, cluster.connections
    )
    return slices_df.repartition(num_partitions).mapInArrow(
        read_slices, DOCUMENT_SCHEMA
    )


def fetch_first_upload(
    spark: SparkSession, cluster: Cluster, index: str, since: datetime
) -> DataFrame:
    """Fetch ``hit_index`` and ``utctime`` of the earliest document at or after ``since``, if any.

    A backfill needs nothing else from its target index, and the lookup runs on the cluster.
    """
    search_body = {"query": _from(since), "sort": ["utctime"], "size": 1}
    response = cluster.call(
        "POST", f"/{quote(index, safe='')}/_search", json.dumps(search_body)
    )
    bodies = [body for _, body in parse_page(response, index).hits]
    rows = [(index, *JsonReader().fields(body, ["utctime"])) for body in bodies]
    earliest_df = spark.createDataFrame(rows, "hit_index string, utctime string")
    return earliest_df.withColumn("utctime", instant("utctime", "utc"))


def parse_page(response: str, index: str) -> Page:
    """Parse a search response, keeping each hit's body verbatim regardless of nesting depth.

    HTTP 200 does not guarantee a complete result. To prevent data loss, raise :class:`ClusterError`
    if the response is truncated or partial, or if a hit lacks an id or an object ``_source``.
    """
    reader = JsonReader()
    cursor, timed_out, shards, hits_object = (
        reader.fields(response, _PAGE_FIELDS) or (None,) * 4
    )
    total, hits_array = reader.fields(hits_object, ["total", "hits"]) or (None, None)
    if (envelopes := reader.elements(hits_array)) is None:
        raise ClusterError(f"the answer for {index} is cut off or is no page of hits")
    if timed_out == "true" or json.loads(shards or "{}").get("failed"):
        raise ClusterError(f"not all shards of {index} answered")
    # Older clusters return the total as a number, and newer ones as an object.
    (total,) = reader.fields(total, ["value"]) or (total,)
    return Page(
        cursor,
        total and int(total),
        [_parse_hit(reader, envelope, index) for envelope in envelopes],
    )


def _parse_hit(reader: JsonReader, envelope: str, index: str) -> tuple[str, str]:
    members = reader.members(envelope) or {}
    hit_id = reader.content(members.get("_id"))
    source = members.get("_source")
    if hit_id is None or source is None or source.text[0] != "{":
        raise ClusterError(
            f"hit {hit_id!r} of {index} lacks an _id or an object _source"
        )
    return hit_id, source.text


def _from(start: datetime) -> dict:
    return {"range": {"utctime": {"gte": start.isoformat()}}}


def _scroll_slice(
    cluster: Cluster, search_body: dict, index: str, slices: int, slice_no: int
) -> Iterator[pa.RecordBatch]:
    if slices > 1:
        search_body = search_body | {"slice": {"id": slice_no, "max": slices}}
    path = f"/{quote(index, safe='')}/_search?scroll={SCROLL_KEEP_ALIVE}"
    page = parse_page(cluster.call("POST", path, json.dumps(search_body)), index)
    expected, received = page.total, 0
    try:
        while page.hits:
            received += len(page.hits)
            ids, bodies = zip(*page.hits)
            columns = [ids, [index] * len(ids), bodies]
            yield pa.record_batch(columns, schema=to_arrow_schema(DOCUMENT_SCHEMA))
            scroll_body = {"scroll_id": page.cursor, "scroll": SCROLL_KEEP_ALIVE}
            page = parse_page(
                cluster.call("POST", "/_search/scroll", json.dumps(scroll_body)), index
            )
    finally:
        with suppress(ClusterError):
            cluster.call(
                "DELETE", "/_search/scroll", json.dumps({"scroll_id": page.cursor})
            )

    # The cursor advances even if a response is lost. Fail so that Spark retries the whole slice.
    if received != expected:
        raise CountMismatchError(
            f"slice {slice_no} of {index} gave {received} of {expected} hits"
        )
