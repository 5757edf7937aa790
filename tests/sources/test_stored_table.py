from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from millrace.operators.frames import create_small_dataframe
from millrace.sources.filesystem import OwnedFolder, SharedPath
from millrace.sources.stored_table import (
    MicroBatch,
    CheckpointMismatchError,
    StoredTable,
)
from millrace.workspace import (
    discard,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(
        spark, str(tmp_path / "my table"), key=["id"], partition_by="part"
    )
    stored_table.replace(make_df(spark, (1, "a", 0), (2, "b", 1)))
    return stored_table


def make_df(spark, *rows):
    return create_small_dataframe(spark, rows, "id int, value string, part int")


def test_upsert_inserts_updates_and_ignores_replayed_batches(spark, table):
    table.upsert(make_df(spark, (2, None, 1), (3, "c", 1)), MicroBatch("stream", 0))
    table.upsert(make_df(spark), MicroBatch("stream", 1))
    table.upsert(make_df(spark, (1, "replayed", 0)), MicroBatch("stream", 0))
    assert_same_rows(
        collect_tuples(table.read()), [(1, "a", 0), (2, None, 1), (3, "c", 1)]
    )
    assert collect_tuples(
        table.read([1], among=make_df(spark, (1, "", 9), (2, "", 9)))
    ) == [(2, None, 1)]


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, table):
    with pytest.raises(PySparkException):
        table.upsert(
            table.read().withColumn("value", raise_error("lost").cast("string")),
            MicroBatch("stream", 0),
        )
    assert_same_rows(collect_tuples(table.read()), [(1, "a", 0), (2, "b", 1)])
    table.upsert(make_df(spark, (1, "z", 0)), MicroBatch("stream", 0))
    assert_same_rows(collect_tuples(table.read()), [(1, "z", 0), (2, "b", 1)])


def test_compaction_preserves_rows_and_superseded_folders(spark, table):
    table.upsert(make_df(spark, (1, "z", 0)), MicroBatch("stream", 4))
    table.append(make_df(spark, (3, "c", None)))
    table.compact()
    assert_same_rows(
        collect_tuples(table.read()), [(1, "z", 0), (2, "b", 1), (3, "c", None)]
    )
    assert [Path(folder).exists() for folder in table.superseded_folders()] == [
        True
    ] * 3
    assert table.has_batch(MicroBatch("stream", 4))


def test_upsert_rewrites_only_affected_partitions_without_growing_active_file_count(
    spark, table
):
    unaffected_files = table.read([0]).inputFiles()
    for batch_id in range(4):
        table.upsert(
            make_df(spark, (2 + batch_id % 2, f"v{batch_id}", 1)),
            MicroBatch("stream", batch_id),
        )
    table.upsert(make_df(spark, (2, "replayed", 1)), MicroBatch("stream", 1))
    assert_same_rows(
        collect_tuples(table.read()), [(1, "a", 0), (2, "v2", 1), (3, "v3", 1)]
    )
    assert (
        table.read([0]).inputFiles() == unaffected_files
        and len(table.read().inputFiles()) == 2
    )
    assert len(table.superseded_folders()) == 4


def test_upsert_can_move_row_to_another_partition(spark, table):
    table.upsert(make_df(spark, (1, "moved", 5)), removed=table.read([0]))
    assert_same_rows(collect_tuples(table.read()), [(1, "moved", 5), (2, "b", 1)])
    assert table.partitions() == ["1", "5"] and table.read([0]).isEmpty()


def test_upsert_rejects_batch_from_different_stream(spark, table):
    table.upsert(make_df(spark, (1, "z", 0)), MicroBatch("stream", 3))
    with pytest.raises(CheckpointMismatchError):
        table.upsert(make_df(spark, (1, "new", 0)), MicroBatch("restarted", 0))


def test_scratch_folder_is_created_in_shared_folder_and_deleted_on_scope_exit(spark):
    with scratch_scope():
        folder = create_scratch_folder(spark, "test")
        assert (
            folder.startswith(SharedPath(spark, get_shared_folder(spark)).uri())
            and SharedPath(spark, folder).exists()
        )
    assert not SharedPath(spark, folder).exists()


def test_discard_deletes_only_scratch_tables(spark, table):
    scratch_df = materialize(table.read())
    files = scratch_df.inputFiles()
    discard(scratch_df)
    assert files and not any(SharedPath(spark, file).exists() for file in files)
    with pytest.raises(KeyError):
        discard(table.read())


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_open_loads_table_metadata_and_rows_from_path(spark, table):
    table.upsert(make_df(spark, (1, "z", 0)))
    reopened = StoredTable.open(spark, table.path)
    assert (reopened.key, reopened.partition_by) == (["id"], "part")
    assert_same_rows(collect_tuples(reopened.read()), [(1, "z", 0), (2, "b", 1)])
