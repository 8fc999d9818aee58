from importlib import import_module

import pytest

from sensorferry.errors import NoLiveUploadError
from sensorferry.plans.catalog import discover_queries
from tests.helpers import assert_matches_sql

QUERIES = discover_queries()

# These have no reference SQL; other test modules cover them with brute-force or accuracy checks.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_readings",
    "approx_heavy_rooms",
    "approx_ppm_quantiles",
    "approx_unsent_readings",
    "balanced_upload_slices",
    "bulk_failures",
    "choose_dumps_to_keep",
    "cluster_room_profiles",
    "compare_documents",
    "deliver_with_dead_letters",
    "diff_document_fields",
    "fingerprint_room_days",
    "forecast_hourly_co2",
    "impute_missing_ppm",
    "infer_target_mapping",
    "resume_reindex",
    "retire_source_cluster",
    "score_drifting_sensors",
    "thin_readings",
    "verify_reindex",
}
QUERIES_REQUIRING_LIVE_UPLOAD = {"backfill_gap", "catch_up_after_cutover"}


def get_reference_sql(name):
    return getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper())


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL))
def test_matches_reference_sql(spark, tables, name):
    assert_matches_sql(QUERIES[name](spark, tables), tables, get_reference_sql(name))


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL))
def test_matches_reference_sql_on_edge_cases(
    spark, awkward_tables, small_hot_keys, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_tables), awkward_tables, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_REQUIRING_LIVE_UPLOAD))
def test_handles_empty_tables(spark, empty_tables, name):
    result = QUERIES[name](spark, empty_tables)
    if name == "approx_distinct_readings":
        assert result.collect() == [("*", 0, 0)]
    elif name in QUERIES_WITHOUT_SQL:
        assert result.collect() == []
    else:
        assert_matches_sql(result, empty_tables, get_reference_sql(name))


@pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_LIVE_UPLOAD))
def test_raises_on_empty_target(spark, empty_tables, name):
    with pytest.raises(NoLiveUploadError):
        QUERIES[name](spark, empty_tables)
