"""Test the cluster client using fake transports instead of a server.

All URLs and credentials are dummy values.
"""

import json
from dataclasses import replace
from datetime import datetime
from io import BytesIO
from urllib.error import HTTPError
from urllib.parse import unquote
from urllib.response import addinfourl

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from sensorferry.cluster import Cluster
from sensorferry.errors import ClusterError
from sensorferry.jobs.migrate import transfer_between_clusters
from sensorferry.sinks.cluster import BulkSender
from sensorferry.sinks.delivery import Action
from sensorferry.sources.cluster import fetch_first_upload, parse_page, scan_cluster
from sensorferry.sources.tables import table_location
from tests.helpers import collect_sorted_rows

BODY = '{"km":1.50,\n "_source":{"_id":"x"}}'


def make_scripted_cluster(*responses, **options):
    """Return a fake cluster that replays ``responses`` in order, and its request log."""
    remaining, requests = list(responses), []

    def transport(request, timeout):
        requests.append(request)
        response = remaining.pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    return (
        Cluster("http://a.invalid/", first_pause=0, transport=transport, **options),
        requests,
    )


def make_source_cluster(doc_counts, page_size=2, stride=2, failed_shards=0):
    """Return a fake cluster of numbered documents. A ``stride`` above ``page_size`` skips some."""

    def transport(request, timeout):
        if request.selector.startswith("/_cat/indices"):
            return 200, json.dumps(
                [{"index": i, "docs.count": str(n)} for i, n in doc_counts.items()]
            )
        payload = json.loads(request.data)
        if "scroll_id" in payload:
            ids = payload["scroll_id"].split()
        else:
            slice_spec = payload.get("slice", {"id": 0, "max": 1})
            doc_count = doc_counts[unquote(request.selector.split("/")[1])]
            ids = [
                str(n) for n in range(slice_spec["id"], doc_count, slice_spec["max"])
            ]
        hits = ",".join(
            f'{{"_id":"{n}","_source":{BODY},"sort":[0]}}' for n in ids[:page_size]
        )
        return 200, (
            f'{{"_scroll_id":"{" ".join(ids[stride:])}","_shards":{{"failed":{failed_shards}}},'
            f'"hits":{{"total":{{"value":{len(ids)}}},"hits":[{hits}]}}}}'
        )

    return Cluster("http://a.invalid", transport=transport)


def test_http_error_is_handled_as_response(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.selector == "/locked":
            raise HTTPError(request.full_url, 403, "Forbidden", {}, BytesIO(b"not you"))
        return addinfourl(BytesIO(f"日 {timeout}".encode()), {}, request.full_url, 200)

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    cluster = Cluster("http://a.invalid", timeout=7)
    assert cluster.call("GET", "/open") == "日 7"
    with pytest.raises(ClusterError, match="403 not you"):
        cluster.call("GET", "/locked")


def test_call_sends_basic_auth_and_retries_transient_errors():
    cluster, requests = make_scripted_cluster(
        TimeoutError(), (503, "busy"), (200, "fine"), username="ann", password="made-up"
    )
    assert cluster.call("GET", "/x") == "fine"
    assert [request.full_url for request in requests] == ["http://a.invalid/x"] * 3
    assert requests[0].get_header("Authorization") == "Basic YW5uOm1hZGUtdXA="
    assert "made-up" not in repr(cluster)


@pytest.mark.parametrize("status, attempts", [(401, 1), (429, 3)])
def test_call_raises_on_permanent_error_or_exhausted_retries(status, attempts):
    cluster, requests = make_scripted_cluster(*[(status, "no")] * 9, retries=2)
    with pytest.raises(ClusterError, match=str(status)):
        cluster.call("GET", "/x")
    assert len(requests) == attempts


def test_bulk_sender_retries_only_throttled_actions():
    def make_response(*statuses):
        return 200, json.dumps(
            {"items": [{"create": {"status": status}} for status in statuses]}
        )

    cluster, requests = make_scripted_cluster(
        make_response(201, 429, 400), make_response(201)
    )
    outcomes = BulkSender(cluster)(
        [Action("create", "i", doc_id, "{}") for doc_id in "abc"]
    )
    assert [outcome.status for outcome in outcomes] == [201, 201, 400]
    assert requests[1].data == b'{"create": {"_index": "i", "_id": "b"}}\n{}\n'


def test_scan_reads_all_pages_and_slices_verbatim(spark):
    source = make_source_cluster({"a+leaf/日": 11, "leaf_empty": 0, "solar": 3})
    documents_df = scan_cluster(spark, source, "leaf", documents_per_slice=4)
    assert collect_sorted_rows(documents_df) == sorted(
        (str(n), "a+leaf/日", BODY) for n in range(11)
    )
    limited_df = scan_cluster(
        spark, replace(source, connections=2), "leaf", documents_per_slice=4
    )
    assert limited_df.rdd.getNumPartitions() == 2 and collect_sorted_rows(
        limited_df
    ) == collect_sorted_rows(documents_df)
    assert scan_cluster(spark, source, "nothing").count() == 0


@pytest.mark.parametrize(
    "trouble, message",
    [({"stride": 4}, "gave 4 of 6"), ({"failed_shards": 1}, "not all shards")],
)
def test_incomplete_scroll_fails(spark, trouble, message):
    with pytest.raises(PythonException, match=message):
        scan_cluster(
            spark, make_source_cluster({"leaf": 6}, **trouble), "leaf"
        ).collect()


def test_parse_page_handles_deep_nesting_long_numbers_and_both_total_formats():
    body = f'{{"a":{"[" * 30_000}{"]" * 30_000},"b":{"9" * 5_000}}}'
    hit = f'{{"inner_hits":{{"_source":{{}}}},"_id":"x","\\u005fsource": {body} }}'
    for total in ("7", '{"value":7}'):
        text = f'{{"_scroll_id":"c","hits":{{"total":{total},"hits":[{hit}]}}}}'
        assert parse_page(text, "leaf") == ("c", 7, [("x", body)])


def test_recorded_response_parses_to_stored_documents_or_raises(tables):
    def get_ids_if_valid(text):
        try:
            page = json.loads(text)
            hits = page["hits"]["hits"]
            is_complete = not page["timed_out"] and not page["_shards"]["failed"]
            ids = [
                hit["_id"]
                for hit in hits
                if hit["_id"] and type(hit["_source"]) is dict
            ]
        except (ValueError, KeyError):
            return None
        return ids if is_complete and len(ids) == len(hits) else None

    stored_docs, response_rows = (
        pq.read_table(table_location(tables, name)).to_pylist()
        for name in ("source_docs", "scroll_replies")
    )
    bodies = {
        (row["hit_index"], row["hit_id"]): row["body"].strip() for row in stored_docs
    }
    responses = [(row["body"] or "", row["hit_index"]) for row in response_rows]
    assert {get_ids_if_valid(text) is None for text, _ in responses} == {True, False}
    for text, index in responses:
        if (ids := get_ids_if_valid(text)) is None:
            with pytest.raises(ClusterError):
                parse_page(text, index)
        else:
            assert parse_page(text, index).hits == [
                (doc_id, bodies[index, doc_id]) for doc_id in ids
            ]


def test_fetch_first_upload_queries_cluster(spark):
    page = {
        "hits": {
            "hits": [{"_id": "a", "_source": {"utctime": "2023-07-03T09:00:00+09:00"}}]
        }
    }
    cluster, requests = make_scripted_cluster((200, json.dumps(page)))
    first_upload_df = fetch_first_upload(spark, cluster, "co2", datetime(2023, 6, 1))
    assert collect_sorted_rows(first_upload_df) == [("co2", datetime(2023, 7, 3))]
    assert b'{"gte": "2023-06-01T00:00:00"}' in requests[0].data


def test_transfer_preserves_ids_and_dead_letters_rejected_documents(spark, tmp_path):
    def target_transport(request, timeout):
        actions = map(json.loads, request.data.splitlines()[::2])
        statuses = [
            {"0": 409, "1": 400}.get(action["create"]["_id"], 201) for action in actions
        ]
        return 200, json.dumps(
            {"items": [{"create": {"status": status}} for status in statuses]}
        )

    clusters = make_source_cluster({"leaf": 3}), Cluster(
        "http://b.invalid", transport=target_transport
    )
    delivery = transfer_between_clusters(spark, *clusters, "leaf", str(tmp_path))
    assert collect_sorted_rows(delivery.results, "doc_id", "ok") == [
        ("0", True),
        ("1", False),
        ("2", True),
    ]
    assert collect_sorted_rows(delivery.dead_letters, "body") == [
        (BODY.replace("\n", " "),)
    ]
