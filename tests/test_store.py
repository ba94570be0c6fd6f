"""Tests for incremental batch updates to the table store."""

import pytest
from pyspark.sql.functions import col

from logscope.sources import store as store_module
from logscope.sources.store import Store, Table
from tests.builders import collect_sorted_rows, table

SCHEMA = "name string, value int"
KEYED_TABLE = Table("keyed", SCHEMA, key=["name"])
APPEND_ONLY_TABLE = Table("journal", SCHEMA)
PARTITIONED_TABLE = Table("dated", SCHEMA, key=["name"], partition="value DIV 10")


def make_batch_writer(spark, target_table, rows, **options):
    return lambda batch: batch.write(
        target_table, table(spark, rows, SCHEMA), **options
    )


def test_batch_replaces_or_deletes_all_rows_for_key(spark, tmp_path):
    store = Store(spark, str(tmp_path / "odd [name]"))
    store.apply(
        make_batch_writer(spark, KEYED_TABLE, [("a", 1), ("a", 2), ("b", 3), ("c", 4)])
    )
    store.apply(make_batch_writer(spark, KEYED_TABLE, [("a", 5)]))
    store.apply(make_batch_writer(spark, KEYED_TABLE, [("b", None)], deleted=True))
    assert collect_sorted_rows(
        Store(spark, str(tmp_path / "odd [name]")).read(KEYED_TABLE)
    ) == [("a", 5), ("c", 4)]


def test_named_batch_is_idempotent(spark, tmp_path):
    write_batch = make_batch_writer(spark, APPEND_ONLY_TABLE, [("a", 1)])
    assert Store(spark, str(tmp_path)).apply(write_batch, "week 1/2: a-b")
    assert not Store(spark, str(tmp_path)).apply(write_batch, "week 1/2: a-b")
    assert collect_sorted_rows(Store(spark, str(tmp_path)).read(APPEND_ONLY_TABLE)) == [
        ("a", 1)
    ]


def test_failed_batch_is_not_committed(spark, tmp_path):
    def write_then_fail(batch):
        make_batch_writer(spark, APPEND_ONLY_TABLE, [("a", 1)])(batch)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        Store(spark, str(tmp_path)).apply(write_then_fail, "first")
    store = Store(spark, str(tmp_path))
    assert (
        collect_sorted_rows(store.read(APPEND_ONLY_TABLE)),
        store.finished_batches,
    ) == ([], [])


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.apply(make_batch_writer(spark, APPEND_ONLY_TABLE, [("a", 1)]), "mine")
    with pytest.raises(FileExistsError):
        second_writer.apply(
            make_batch_writer(spark, APPEND_ONLY_TABLE, [("b", 2)]), "theirs"
        )
    assert collect_sorted_rows(Store(spark, str(tmp_path)).read(APPEND_ONLY_TABLE)) == [
        ("a", 1)
    ]


def test_merging_data_dirs_preserves_table_contents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FAN_IN", 2)
    store, expected = Store(spark, str(tmp_path)), {}
    for batch_number in range(1, 12):
        key = "abcd"[batch_number % 4]
        is_deleted = batch_number % 3 == 0
        store.apply(
            make_batch_writer(
                spark, KEYED_TABLE, [(key, batch_number)], deleted=is_deleted
            )
        )
        expected[key] = None if is_deleted else batch_number
        assert dict(collect_sorted_rows(store.read(KEYED_TABLE))) == {
            k: v for k, v in expected.items() if v
        }
        assert len(store.folders(KEYED_TABLE)) == batch_number.bit_count()


def test_compaction_leaves_superseded_rows_only_in_unused_dirs(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for value in (1, 2):
        store.apply(make_batch_writer(spark, KEYED_TABLE, [("a", value)]))
    dirs_before = store.folders(KEYED_TABLE)
    store.apply(lambda batch: batch.compact(KEYED_TABLE))
    assert store.unused_folders(KEYED_TABLE) == dirs_before
    assert collect_sorted_rows(
        spark.read.parquet(*store.folders(KEYED_TABLE)), "name", "value"
    ) == [("a", 2)]


def test_named_batch_stays_idempotent_after_many_commits(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    write_batch = make_batch_writer(spark, APPEND_ONLY_TABLE, [("a", 1)])
    store.apply(write_batch, "first")
    for batch_number in range(30):
        store.apply(lambda batch: None, f"batch {batch_number}")
    assert not Store(spark, str(tmp_path)).apply(write_batch, "first")
    assert "first" not in max((tmp_path / "_commits").glob("*.json")).read_text()


def test_read_prunes_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FAN_IN", 2)
    store = Store(spark, str(tmp_path / "odd [name]"))
    for rows in (
        [("a", -15), ("b", 11)],
        [("b", 12), ("c", 25)],
        [("d", 19), ("e", 29)],
    ):
        store.apply(make_batch_writer(spark, PARTITIONED_TABLE, rows))
    lookup_df = table(spark, [("b", 12), ("x", 27)], SCHEMA)
    matched_df = store.read(PARTITIONED_TABLE, matching=lookup_df.filter("name = 'b'"))
    assert collect_sorted_rows(matched_df) == [("b", 12)]
    assert all("_partition=1/" in path for path in matched_df.inputFiles())
    since_filter = PARTITIONED_TABLE.since(lookup_df, "value", col("value"))
    assert collect_sorted_rows(
        store.read(PARTITIONED_TABLE, where=since_filter), "value"
    ) == [(12,), (19,), (29,)]

    store.apply(lambda batch: batch.drop_partitions(PARTITIONED_TABLE, {1}))
    assert collect_sorted_rows(store.read(PARTITIONED_TABLE), "name") == [
        ("a",),
        ("c",),
        ("e",),
    ]
    assert (
        sum(
            path.endswith("_partition=1")
            for path in store.unused_folders(PARTITIONED_TABLE)
        )
        == 2
    )
