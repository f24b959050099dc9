"""Test scratch tables and the versioned table store."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from kithlex.settings import BUCKET_BYTES
from kithlex.storage import store as store_module
from kithlex.storage.merge import replace_rows
from kithlex.storage.scratch import (
    IterationState,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from kithlex.storage.store import Store, Table
from tests.support import configured, create_df, collect_sorted_rows

PRICES = Table("prices", "item STRING, price BIGINT", key=("item",))
NOTES = Table("notes", "note STRING")


def get_table_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def upsert_prices(store, *rows):
    with store.change():
        store.write(
            PRICES,
            create_df(store.spark, PRICES.schema, rows),
            delete_if="price IS NULL",
        )


def mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_shared_folder(mock_cluster_session({"spark.checkpoint.dir": "hdfs:///x"}))
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_dir = get_table_folder(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_dir = get_table_folder(materialize(spark.range(1)))
        assert scoped_dir.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_iteration_state_retains_only_latest_table(spark):
    state = IterationState()
    first_df, _ = state.advance(spark.range(2))
    second_df, _ = state.advance(first_df.selectExpr("id + 1 AS id"))
    assert not get_table_folder(first_df).exists()
    assert collect_sorted_rows(second_df) == [(1,), (2,)]


def test_upserts_and_deletes_preserve_earlier_snapshots(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert collect_sorted_rows(store.read(PRICES)) == []
    upsert_prices(store, ("a", 1), ("b", 2), ("c", 3))
    snapshot_df = store.read(PRICES)
    upsert_prices(store, ("a", 9), ("b", None), ("d", 4), ("unknown", None))
    assert collect_sorted_rows(store.reopened().read(PRICES)) == [
        ("a", 9),
        ("c", 3),
        ("d", 4),
    ]
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 2), ("c", 3)]


def test_failed_transaction_commits_no_tables(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(ZeroDivisionError), store.change():
        store.write(NOTES, create_df(spark, NOTES.schema, [("lost",)]))
        raise ZeroDivisionError
    assert not store.reopened().holds(NOTES)


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    upsert_prices(first_writer, ("a", 1))
    with pytest.raises(FileExistsError):
        upsert_prices(second_writer, ("a", 2))
    assert collect_sorted_rows(first_writer.reopened().read(PRICES)) == [("a", 1)]


def test_commits_beyond_folder_limit_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    store = Store(spark, str(tmp_path))
    for rows in ([("a", 1), ("b", 1)], [("a", 2)], [("b", None)]):
        upsert_prices(store, *rows)
    prices_df = store.reopened().read(PRICES)
    assert len({path.rpartition("/")[0] for path in prices_df.inputFiles()}) == 1
    assert collect_sorted_rows(prices_df) == [("a", 2)]


@pytest.fixture
def large_store(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with configured(spark, {BUCKET_BYTES.key: "100000"}):
        with store.change():
            store.write(
                PRICES,
                spark.range(200_000).selectExpr("id AS item", "hash(id) AS price"),
            )
        yield store


def get_total_bytes(paths) -> int:
    return sum(Path(urlparse(str(path)).path).stat().st_size for path in paths)


def test_key_lookup_reads_only_matching_bucket(spark, large_store):
    upsert_prices(large_store, ("7", 1))
    result_df = large_store.read(
        PRICES, among=create_df(spark, "item STRING", [("7",)])
    )
    assert collect_sorted_rows(result_df) == [("7", 1)]
    assert (
        len({Path(path).parent for path in result_df.inputFiles() if "bucket=" in path})
        == 1
    )
    assert (
        get_total_bytes(result_df.inputFiles())
        < get_total_bytes(large_store.read(PRICES).inputFiles()) / 10
    )
    assert (
        collect_sorted_rows(
            large_store.read(PRICES, among=create_df(spark, "item STRING", []))
        )
        == []
    )


def test_small_commits_do_not_rewrite_table_or_inflate_storage(large_store, tmp_path):
    base_files = set(large_store.read(PRICES).inputFiles())
    for i in range(50):
        upsert_prices(large_store, (str(i % 30), None if i % 2 else i))
    prices_df = large_store.reopened().read(PRICES)
    assert base_files < set(prices_df.inputFiles())
    assert get_total_bytes(tmp_path.rglob("*.parquet")) < 1.1 * get_total_bytes(
        base_files
    )
    expected = {str(i % 30): i for i in range(0, 50, 2)}
    assert dict(collect_sorted_rows(prices_df.where("int(item) < 30"))) == expected


def test_writer_preserves_folders_from_previous_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 1)
    monkeypatch.setattr(store_module, "KEPT_VERSIONS", 1)
    upsert_prices(Store(spark, str(tmp_path)), ("a", 1))
    previous_dirs = set(tmp_path.glob("prices/*"))
    store = Store(spark, str(tmp_path))
    for price in range(3):
        upsert_prices(store, ("a", price))
    assert previous_dirs < set(tmp_path.glob("prices/*"))


def test_replace_rows_writes_only_changed_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    upsert_prices(store, ("same", 1), ("changed", 1), ("gone", 1), ("outside", 1))
    keys_df = create_df(
        spark, "item STRING", [("same",), ("changed",), ("gone",), ("new",)]
    )
    with store.change():
        replacement_df = create_df(
            spark, PRICES.schema, [("same", 1), ("changed", 2), ("new", 2)]
        )
        replace_rows(store, PRICES, replacement_df, keys_df)
    assert dict(collect_sorted_rows(store.read(PRICES))) == {
        "same": 1,
        "changed": 2,
        "new": 2,
        "outside": 1,
    }
    assert spark.read.parquet(str(max(tmp_path.glob("prices/*")))).count() == 3
