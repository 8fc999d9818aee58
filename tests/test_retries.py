"""Tests that jobs produce the same results when Spark retries partially completed tasks."""

from collections import Counter
from pathlib import Path

from pyspark import TaskContext

from sensorferry.jobs import migrate, publish
from sensorferry.operators.publishing import describe_actions
from sensorferry.plans import dumps_sql, publishing_sql
from sensorferry.sinks.bulk import read_bulk
from sensorferry.sinks.delivery import Outcome
from sensorferry.sources.tables import load
from tests.helpers import assert_matches_sql, collect_sorted_rows, fetch_sql_rows


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it yields all its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_task_retries_do_not_duplicate_or_miscount_migrated_docs(
    spark, awkward_tables, tmp_path
):
    documents = fail_first_task_attempt(
        load(spark, awkward_tables, "source_docs").repartition(3)
    )
    stages = migrate.migrate_sensor_data(documents, str(tmp_path))
    actions = describe_actions(read_bulk(spark, str(tmp_path))).drop("index_name")
    assert_matches_sql(actions, awkward_tables, publishing_sql.MIGRATE_SENSOR_DATA)
    exported = fetch_sql_rows(awkward_tables, dumps_sql.EXPORT_SENSOR_INDICES)
    assert stages["export"].facts["exported"] == len(exported)


def test_retried_delivery_records_each_reading_once(spark, awkward_tables, tmp_path):
    marker_dir = tmp_path / "target"
    marker_dir.mkdir()

    def sender(chunk):
        outcomes = []
        for action in chunk:
            marker = Path(marker_dir, action.doc_id)
            outcomes.append(Outcome(409 if marker.exists() else 201))
            marker.touch()
        if TaskContext.get().attemptNumber() == 0:
            raise SystemExit("lost")
        return outcomes

    readings = load(spark, awkward_tables, "stored_readings")
    delivery = publish.deliver_readings(readings, sender, f"{tmp_path}/out")
    assert Counter(collect_sorted_rows(delivery.results, "ok")) == {
        (True,): readings.count()
    }
    assert len(list(marker_dir.iterdir())) == readings.count()
