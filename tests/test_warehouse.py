"""Test atomic multi-table commits and scratch tables in the shared checkpoint directory."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_executed_plan, settings
from tillwright.functions.frames import create_literal_df
from tillwright.sources.scratch import materialize, materialized, create_scratch_folder
from tillwright.sources.warehouse import Batch, Warehouse, WriteConflictError


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, pairs, "key string, value int")


def test_reads_are_snapshot_isolated(warehouse, rows):
    with warehouse.update() as update:
        update.replace("t", rows(("a", 1)))
    snapshot = warehouse.tables()
    with warehouse.update() as update:
        update.replace("t", rows(("a", 2)))
        assert_same_rows(warehouse.read("t"), [("a", 1)])
    assert_same_rows(snapshot["t"], [("a", 1)])
    assert_same_rows(warehouse.read("t"), [("a", 2)])
    assert len(warehouse.superseded_folders()) == 1


def test_failed_update_rolls_back_and_leaves_no_files(warehouse, rows):
    with warehouse.update() as update:
        update.replace("t", rows(("a", 1)))
    with pytest.raises(InterruptedError), warehouse.update(Batch("feed")) as update:
        update.replace("t", rows(("a", 2)))
        update.replace("u", rows(("b", 3)))
        raise InterruptedError
    assert list(warehouse.tables()) == ["t"]
    assert_same_rows(warehouse.read("t"), [("a", 1)])
    assert not warehouse.holds(Batch("feed"))
    assert warehouse.superseded_folders() == []


def test_concurrent_writes_conflict_only_on_same_table(warehouse, rows):
    with warehouse.update() as slow, warehouse.update() as quick:
        slow.replace("t", rows(("a", 1)))
        quick.replace("u", rows(("b", 2)))
    assert sorted(warehouse.tables()) == ["t", "u"]

    with pytest.raises(
        WriteConflictError
    ), warehouse.update() as slow, warehouse.update() as quick:
        slow.append("t", rows(("slow", 0)))
        quick.append("t", rows(("quick", 0)))
    assert_same_rows(warehouse.read("t"), [("a", 1), ("quick", 0)])


def test_minor_and_full_compaction_preserve_rows_and_committed_batches(
    spark, tmp_path, rows
):
    warehouse = Warehouse(spark, str(tmp_path), max_increments=2)
    batches = [
        [("base", 0), (None, 0)],
        *([(None, n), (f"k{n % 2}", n)] for n in range(1, 5)),
    ]
    for batch_id, batch in enumerate(batches):
        with warehouse.update(Batch("feed", batch_id)) as update:
            update.upsert("latest", rows(*batch), ["key"])
            update.append("log", rows(*batch))
    all_rows = [row for batch in batches for row in batch]

    def assert_no_data_loss():
        assert_same_rows(warehouse.read("latest"), dict(all_rows).items())
        assert_same_rows(warehouse.read("log"), all_rows)
        assert warehouse.holds(Batch("feed", 4)) and not warehouse.holds(
            Batch("feed", 5)
        )

    assert_no_data_loss()
    assert len(warehouse.read("log").inputFiles()) == 3
    assert_same_rows(
        warehouse.read("latest", rows((None, 0)).select("key")), [(None, 4)]
    )
    with warehouse.update() as update:
        update.compact("latest")
        update.compact("log")
    assert_no_data_loss()
    assert "Join" not in get_executed_plan(warehouse.read("latest"))


def test_scan_and_join_count_is_constant_after_two_upserts(spark, warehouse, rows):
    def get_plan_operators() -> list[str]:
        matched_df = warehouse.read("t", matching=rows(("a", 0)).select("key"))
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            return re.findall("FileScan|Join", get_executed_plan(matched_df))

    plans = {}
    for i in range(33):
        with warehouse.update() as update:
            update.upsert("t", rows(("a", i)), ["key"])
        if i in (2, 32):
            plans[i] = get_plan_operators()
    assert plans[32] == plans[2]
    assert_same_rows(warehouse.read("t"), [("a", 32)])


def test_minor_compaction_does_not_rewrite_compacted_files(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path), max_increments=1)
    files = []
    for i in range(5):
        with warehouse.update() as update:
            update.upsert("t", rows(("a", i), (f"k{i}", 0)), ["key"])
        files.append(set(warehouse.read("t").inputFiles()))
    assert files[2] < files[4] and len(files[4]) == 3
    assert_same_rows(warehouse.read("t"), [("a", 4), *((f"k{i}", 0) for i in range(5))])


def test_append_rejects_table_with_upsert_keys(warehouse, rows):
    with pytest.raises(ValueError, match="on keys"), warehouse.update() as update:
        update.replace("t", rows(("a", 1)))
        update.upsert("t", rows(("a", 2)), ["key"])
        update.append("t", rows(("a", 3)))


def test_append_rejects_schema_mismatch(warehouse, rows):
    with pytest.raises(
        ValueError, match="lack its columns.*value"
    ), warehouse.update() as update:
        update.replace("t", rows(("a", 1)))
        update.append("t", rows(("b", 2)).withColumn("value", F.lit("two")))


def test_filter_prunes_partitions_after_upsert_changes_partition_value(warehouse, rows):
    with warehouse.update() as update:
        update.replace(
            "t", rows(("a", 1), ("b", 1), ("c", 2), ("d", None)), partition_by=["value"]
        )
        update.upsert(
            "t", rows(("a", 2), ("d", 1)).withColumn("new", F.lit(True)), ["key"]
        )
    filtered_df = warehouse.read("t").filter("value = 1").select("key", "new")
    assert_same_rows(filtered_df, [("b", None), ("d", True)])
    assert "PartitionFilters: [isnotnull(value" in get_executed_plan(filtered_df)


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(KeyError, match="no table orders"):
        warehouse.read("orders")


def test_scratch_tables_use_session_checkpoint_dir(spark, tmp_path):
    legacy_conf = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    with settings(spark, legacy_conf), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        with materialized(spark.range(3), "short-lived") as temp_df:
            assert temp_df.count() == 3
        assert list(tmp_path.iterdir()) == []
        scratch_df = materialize(spark.range(3), "kept")
    assert all(
        Path.from_uri(file).is_relative_to(tmp_path) for file in scratch_df.inputFiles()
    )
    assert "Range" not in get_executed_plan(scratch_df)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "anything"
        )
