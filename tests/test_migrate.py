import json

import pytest

from sensorferry.errors import CountMismatchError, MigrationError
from sensorferry.jobs import load, migrate
from sensorferry.schema import DOCUMENT_SCHEMA
from sensorferry.sinks.bulk import read_bulk
from sensorferry.storage.keyed_table import KeyedTable
from tests.helpers import collect_sorted_rows


def test_interrupted_migration_resumes_and_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    reading = {"number": "a", "JPtime": "2023-01-01T00:00:00"}
    bodies = {
        "b": reading | {"PPM": 2},
        "a": reading | {"PPM": 1},
        "c": reading | {"utctime": "?"},
    }
    rows = [(hit_id, "co2", json.dumps(body)) for hit_id, body in bodies.items()]
    original_publish_table = migrate.publish_table

    def publish_then_interrupt(*args, **kwargs):
        original_publish_table(*args, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(migrate, "publish_table", publish_then_interrupt)
        migrate.migrate_sensor_data(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA), str(tmp_path)
        )

    empty_source_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    stages = migrate.migrate_sensor_data(empty_source_df, str(tmp_path))
    (action,) = read_bulk(spark, str(tmp_path)).collect()
    assert json.loads(action.body)["PPM"] == 1
    assert collect_sorted_rows(
        load.rejects(KeyedTable(spark, stages["clean"].folder)), "hit_id"
    ) == [("c",)]
    assert migrate.migrate_sensor_data(empty_source_df, str(tmp_path)) == stages
    with pytest.raises(MigrationError, match="other settings"):
        migrate.migrate_sensor_data(empty_source_df, str(tmp_path), index="another")


def test_driving_log_migration_fails_on_count_mismatch(spark, tmp_path, monkeypatch):
    documents_df = spark.createDataFrame(
        [("1", "leaf", "{}"), ("2", "leaf", "{}")], DOCUMENT_SCHEMA
    )
    original_index_actions = migrate.index_actions
    monkeypatch.setattr(
        migrate, "index_actions", lambda df: original_index_actions(df.limit(1))
    )
    with pytest.raises(CountMismatchError, match="exported=2, delivered=1"):
        migrate.migrate_driving_logs(documents_df, str(tmp_path))
