from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from indexwarden.storage import files
from indexwarden.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    get_shared_folder,
)
from indexwarden.storage.versioned import (
    NULL_PARTITION,
    DatePartitioning,
    VersionedTable,
)
from tests.builders import T, day, make_df, collect_sorted_rows

SCHEMA = "key int, on date, value string"


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    table = VersionedTable(spark, str(tmp_path), DatePartitioning("on"))
    table.replace(
        make_df(spark, [(1, day(0), "a"), (2, day(1), "b"), (None, None, "c")], SCHEMA)
    )
    return table


def test_failed_write_leaves_table_unchanged(spark, table):
    original_rows = collect_sorted_rows(table.read())
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", F.raise_error("stop").cast("string"))
        )
    assert (
        collect_sorted_rows(VersionedTable(spark, table.path).read()) == original_rows
    )


def test_readers_have_snapshot_isolation(spark, table):
    snapshot = table.read()
    table.replace(make_df(spark, [], SCHEMA))
    assert (snapshot.count(), table.read().count()) == (3, 0)
    assert table.read().columns == snapshot.columns


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read([str(day(1))]).inputFiles()
    table.upsert(
        make_df(spark, [(1, day(2), "moved"), (None, None, "new")], SCHEMA), ["key"]
    )
    assert collect_sorted_rows(table.read()) == [
        (None, None, "new"),
        (1, day(2), "moved"),
        (2, day(1), "b"),
    ]
    assert unaffected_files and set(unaffected_files) <= set(table.read().inputFiles())
    assert collect_sorted_rows(table.read([NULL_PARTITION]), "value") == [("new",)]


def test_upsert_deletes_in_scope_rows_missing_from_source(spark, table):
    table.upsert(
        make_df(spark, [], SCHEMA), ["on"], scope=make_df(spark, [(day(0),)], "on date")
    )
    assert collect_sorted_rows(table.read(), "value") == [("b",), ("c",)]


def test_reopened_table_keeps_original_partitioning(spark, table):
    reopened = VersionedTable(spark, table.path, DatePartitioning("on", "year"))
    reopened.replace_partitions_of(make_df(spark, [(9, day(1), "z")], SCHEMA))
    assert collect_sorted_rows(table.read(), "value") == [("a",), ("c",), ("z",)]


def test_append_missing_adds_each_key_once(spark, table):
    for _ in range(2):
        table.append_missing(
            make_df(spark, [(1, day(0), "x"), (3, day(0), "d")], SCHEMA), ["key"]
        )
    assert collect_sorted_rows(table.read(), "value") == [
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]


def test_progress_is_committed_with_rows_and_preserved_by_later_commits(spark, table):
    other_handle = VersionedTable(spark, table.path)
    assert other_handle.progress is None
    table.append(make_df(spark, [(4, T, "d")], SCHEMA), progress=0)
    table.append(make_df(spark, [(5, T, "e")], SCHEMA))
    assert (other_handle.progress, other_handle.read().count()) == (0, 5)


def test_atomic_write_never_overwrites_existing_file(spark, tmp_path):
    files.write_text_atomically(spark, f"{tmp_path}/note", "första")
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, f"{tmp_path}/note", "second")
    assert files.read_text(spark, f"{tmp_path}/note") == "första"
    assert files.list_names(spark, str(tmp_path)) == ["note"]


def test_materialize_writes_to_shared_folder(spark):
    materialized = materialize(spark.range(3), "numbers")
    assert materialized.count() == 3
    assert all(get_shared_folder(spark) in path for path in materialized.inputFiles())


def test_cluster_requires_configured_shared_folder():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared"})
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(make_cluster_session({}))
