from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from threading import Barrier
from types import SimpleNamespace

import pytest

from sensorferry.errors import ConcurrentCommitError, MigrationError
from sensorferry.jobs.load import upsert_table
from sensorferry.jobs.publish import write_readings_as_bulk
from sensorferry.sinks.bulk import read_bulk
from sensorferry.sources.tables import scan_readings
from sensorferry.storage import layered_table
from sensorferry.storage.folders import (
    list_names,
    read_json,
    scratch_folder,
    staged,
    write_json,
)
from sensorferry.storage.journal import Journal
from sensorferry.storage.keyed_table import KeyedTable
from tests.helpers import readings, collect_sorted_rows

JANUARY = datetime(2023, 1, 5)
FEBRUARY = datetime(2023, 2, 5)


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/x-"
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MigrationError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_scratch_folder_falls_back_to_warehouse_dir_in_local_mode():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/w"}, sparkContext=context
    )
    assert scratch_folder(session, "x").startswith("file:/w/scratch/x-")


def test_staged_table_removes_only_its_own_files_on_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    names_before = list_names(spark, checkpoint_dir)
    with pytest.raises(OSError), staged(spark.range(3), "numbers") as staged_df:
        assert (
            staged_df.count() == 3 and list_names(spark, checkpoint_dir) != names_before
        )
        raise OSError
    assert list_names(spark, checkpoint_dir) == names_before


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    write_json(spark, f"{tmp_path}/new/facts", {"room": "会議室"})
    with pytest.raises(FileExistsError):
        write_json(spark, f"{tmp_path}/new/facts", {})
    assert read_json(spark, f"{tmp_path}/new/facts") == {"room": "会議室"}


def test_failed_commit_output_is_not_visible(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))

    def write_then_fail(folder):
        spark.range(5).write.parquet(f"{folder}/numbers")
        raise OSError

    with pytest.raises(OSError):
        journal.once("count", write_then_fail)
    assert journal.latest() is None
    journal.once(
        "count", lambda folder: spark.range(2).write.parquet(f"{folder}/numbers")
    )
    journal.once("count", write_then_fail)
    assert collect_sorted_rows(journal.read("numbers", "id long")) == [(0,), (1,)]


def test_failed_first_commit_output_is_not_read_as_plain_files(spark, tmp_path):
    def write_then_fail(folder):
        write_readings_as_bulk(readings(spark, {}), f"{folder}/actions")
        raise OSError

    with pytest.raises(OSError):
        Journal(spark, str(tmp_path)).commit("first", write_then_fail)
    assert read_bulk(spark, str(tmp_path)).count() == 0
    with pytest.raises(MigrationError, match="no load"):
        scan_readings(spark, str(tmp_path))


def test_slower_concurrent_commit_is_rejected(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    with pytest.raises(ConcurrentCommitError):
        journal.commit(
            "slow", lambda _: journal.commit("fast", lambda _: {"by": "fast"}).facts
        )
    assert journal.latest().folder.endswith("fast")


def test_exactly_one_concurrent_commit_succeeds_and_table_stays_readable(
    spark, tmp_path
):
    journal = Journal(spark, str(tmp_path))
    barrier = Barrier(4, timeout=120)

    def write_then_wait(folder):
        spark.range(1).write.parquet(f"{folder}/numbers")
        barrier.wait()

    with ThreadPoolExecutor(4) as pool:
        futures = [
            pool.submit(journal.commit, "race", write_then_wait) for _ in range(4)
        ]
    (winner,) = [
        future
        for future in futures
        if type(future.exception()) is not ConcurrentCommitError
    ]
    assert journal.latest() == journal.find("race") == winner.result()
    assert journal.read("numbers", "id long").count() == 1


def test_small_batches_are_compacted_without_rewriting_large_layer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layered_table, "LAYERS_PER_TIER", 2)
    location = str(tmp_path)
    large_df = spark.range(1_000)
    table = layered_table.LayeredTable(
        spark, location, large_df.schema, "id", type(large_df).distinct
    )
    first_commit = Journal(spark, location).commit(
        "batch", partial(table.append, large_df)
    )
    for start in range(999, 1_003):
        last_commit = Journal(spark, location).commit(
            "batch", partial(table.append, spark.range(start, start + 1))
        )
    assert first_commit.facts["layers"].items() < last_commit.facts["layers"].items()
    assert sorted(last_commit.facts["layers"].values()) == [4, 1_000]
    assert table.read().count() == 1_003
    with pytest.raises(MigrationError):
        upsert_table(readings(spark), location)


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    location = str(tmp_path)
    upsert_table(readings(spark, {"jptime": JANUARY}, {"jptime": FEBRUARY}), location)
    before_df = scan_readings(spark, location)
    rewritten_df = upsert_table(
        readings(spark, {"jptime": FEBRUARY, "ppm": 400.0}), location
    )
    after_df = scan_readings(spark, location)

    assert collect_sorted_rows(rewritten_df, "jptime", "outcome") == [
        (FEBRUARY, "filled")
    ]
    assert collect_sorted_rows(before_df, "jptime", "ppm") == [
        (JANUARY, None),
        (FEBRUARY, None),
    ]
    assert collect_sorted_rows(after_df, "jptime", "ppm") == [
        (JANUARY, None),
        (FEBRUARY, 400.0),
    ]
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "period=2023-01-01" in unchanged_file
    (superseded_dir,) = KeyedTable(spark, location).superseded()
    assert superseded_dir.endswith("period=2023-02-01")
    assert not any(superseded_dir in path for path in after_df.inputFiles())


def test_table_keeps_original_partition_granularity(spark, tmp_path):
    parquet_path = f"{tmp_path}/plain"
    location = f"{tmp_path}/table"
    readings(spark, {"jptime": JANUARY}).write.parquet(parquet_path)
    KeyedTable(spark, location, grain="day").adopt(parquet_path)
    for ppm in (None, 400.0):
        upsert_table(readings(spark, {"jptime": JANUARY, "ppm": ppm}), location)

    table = KeyedTable(spark, location)
    assert collect_sorted_rows(table.read(), "ppm") == [(400.0,)]
    assert "period=2023-01-05" in table.read().inputFiles()[0]
    assert collect_sorted_rows(scan_readings(spark, parquet_path), "ppm") == [(None,)]
    with pytest.raises(MigrationError):
        table.adopt(parquet_path)


def test_upsert_rejects_plain_parquet_table(spark, tmp_path):
    readings(spark, {}).write.parquet(f"{tmp_path}/plain")
    with pytest.raises(MigrationError, match="adopt"):
        upsert_table(readings(spark), f"{tmp_path}/plain")
