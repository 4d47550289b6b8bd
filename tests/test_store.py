"""Tests for the table store and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import assert_rows_equal, make_df
from tillwise.sources import store as store_module
from tillwise.sources.scratch import materialize, scratch_scope, get_shared_dir
from tillwise.sources.store import MissingTableError, Store
from tillwise.sources.summaries import collect_summary


def make_notes_df(spark, *rows):
    return make_df(spark, rows, "id bigint, note string")


def test_writes_become_visible_atomically_on_commit(spark, store):
    change = store.change()
    change.append("a", make_notes_df(spark, (1, "x")))
    change.replace("b", make_notes_df(spark, (2, "y")))
    assert store.names() == Store(spark, store.root).names() == []
    change.commit()
    assert store.names() == Store(spark, store.root).names() == ["a", "b"]


def test_failed_transaction_is_not_committed(spark, store):
    with store.change() as change:
        change.append("a", make_notes_df(spark, (1, "kept")))
    with pytest.raises(RuntimeError), store.change() as change:
        change.append("a", make_notes_df(spark, (2, "lost")))
        change.mark("done")
        raise RuntimeError
    for reader in (store, Store(spark, store.root)):
        assert_rows_equal(reader.read("a"), [(1, "kept")])
        assert reader.mark("done") is None


def test_replace_preserves_snapshot_isolation_for_readers(spark, store):
    with store.change() as change:
        change.replace("a", make_notes_df(spark, (1, "old")))
    snapshot_df = store.read("a")
    with store.change() as change:
        change.replace("a", snapshot_df.replace("old", "new"))
    assert_rows_equal(snapshot_df, [(1, "old")])
    assert_rows_equal(store.read("a"), [(1, "new")])


def test_conflicting_concurrent_commit_is_rejected(spark, store):
    first_change = store.change()
    second_change = Store(spark, store.root).change()
    first_change.append("a", make_notes_df(spark, (1, "first")))
    second_change.append("a", make_notes_df(spark, (2, "second")))
    first_change.commit()
    with pytest.raises(FileExistsError):
        second_change.commit()
    assert_rows_equal(Store(spark, store.root).read("a"), [(1, "first")])


def test_finds_latest_commit_regardless_of_commit_count(spark, store):
    for commit_number in range(1, 19):
        with store.change() as change:
            change.mark("number", commit_number)
        assert Store(spark, store.root).mark("number") == commit_number


def test_latest_upsert_wins_before_and_after_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 3)
    expected = {}
    for updates in ({1: "a", 2: "a"}, {2: None, 3: "b"}, {3: "c"}, {}, {1: "e"}):
        with store.change() as change:
            change.upsert("a", make_notes_df(spark, *updates.items()), "id")
        expected |= updates
        assert_rows_equal(store.read("a"), expected.items())
    assert len(store.folders("a")) == 2


def test_compaction_merges_small_appends_and_skips_large_ones(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_APPENDED_FOLDERS", 3)
    batches = [
        [(i, "large") for i in range(10, 5000)],
        *([(i, "small")] for i in range(5)),
    ]
    for batch in batches:
        with store.change() as change:
            change.append("a", make_notes_df(spark, *batch).coalesce(1))
    assert_rows_equal(store.read("a"), sum(batches, []))

    active_dirs = store.folders("a")
    all_dirs = sorted(map(str, Path(store.root, "a").iterdir()))
    assert len(active_dirs) == 3 and all_dirs[0] in active_dirs
    assert sorted(active_dirs + store.unused_folders()) == all_dirs


def test_store_deletes_only_its_own_replaced_files_after_grace_period(spark, store):
    with Store(spark, store.root).change() as change:
        change.replace("a", make_notes_df(spark, (0, "from an earlier run")))
    store = Store(spark, store.root)
    for row_id in range(1, 5):
        with store.change() as change:
            change.replace("a", make_notes_df(spark, (row_id, "own")))
        store.free_replaced(grace_commits=1)
    assert_rows_equal(
        spark.read.parquet(f"{store.root}/a/*").select("id"), [(0,), (3,), (4,)]
    )


def test_missing_table_raises_with_table_name(store):
    with pytest.raises(MissingTableError, match="scores was not found"):
        store.read("scores")


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scratch_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_file.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    fake_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_oversized_summary_raises_instead_of_truncating(spark):
    assert len(collect_summary(spark.range(5), ["id"], 5, "centres")) == 5
    with pytest.raises(ValueError, match="more than 5 centres"):
        collect_summary(spark.range(6), ["id"], 5, "centres")
