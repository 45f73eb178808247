"""Tests for append-only tables, versioned tables and the intermediate results directory."""

from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from marketledger.session import (
    apply_defaults,
    materialize,
    run_concurrently,
    get_shared_dir,
    temporary_steps,
)
from marketledger.sources.filesystem import Folder
from marketledger.sources.inputs import Selection
from marketledger.sources.tables import DAY_SCOPE_PARTITION_COLUMNS, Table
from marketledger.sources.versioned_tables import BatchLog, KeyedTable
from tests.builders import asin_row, day, on
from tests.results import assert_results_equal, rows

KEY_VALUE_SCHEMA = "k string, v bigint"


@pytest.fixture
def pairs(spark):
    def build(*values):
        literals = ", ".join(f"('{key}', {number}L)" for key, number in values)
        return spark.sql(f"FROM VALUES {literals} AS pairs(k, v)")

    return build


def write_orphan_file(path, **columns):
    """Write a Parquet file that simulates uncommitted output from a killed job."""
    path.parent.mkdir(parents=True)
    pq.write_table(pa.table(columns), path)


def test_partitioned_table_round_trip(spark, inputs, tmp_path):
    source_df = inputs.add(
        "asin_daily_history",
        *[asin_row("r", 1, scope=scope) for scope in ("EU", "", "007", "a/b=c")],
        asin_row("r", 1, snapshot_date=day(1)),
    )
    Table(spark, tmp_path / "t", DAY_SCOPE_PARTITION_COLUMNS).append(source_df)

    reopened = Table(spark, tmp_path / "t")
    assert reopened.partition_by == list(DAY_SCOPE_PARTITION_COLUMNS)
    assert_results_equal(reopened.read(), source_df)
    assert reopened.append_missing(source_df).isEmpty()


def test_append_missing_matches_rows_one_to_one_or_by_key(spark, pairs, tmp_path):
    table = Table(spark, tmp_path / "t")
    table.append(pairs(("a", 1)))

    assert rows(table.append_missing(pairs(("a", 1), ("a", 1), ("b", 2)))) == [
        ("a", 1),
        ("b", 2),
    ]
    assert rows(table.append_missing(pairs(("b", 9), ("c", 3)), key=["k"])) == [
        ("c", 3)
    ]
    assert rows(table.read()) == [("a", 1), ("a", 1), ("b", 2), ("c", 3)]


def test_output_staged_by_killed_job_is_never_committed(spark, pairs, tmp_path):
    staged_path = (
        tmp_path / "t/_temporary/0/task_202603100000_0001_m_000000/part-0.parquet"
    )
    write_orphan_file(staged_path, k=["a"], v=[1])
    table = Table(spark, tmp_path / "t")

    table.append_missing(pairs(("a", 1)))

    assert rows(table.read()) == [("a", 1)]


def test_schema_evolution_is_visible_to_any_reader_without_rewriting_data(
    spark, pairs, tmp_path
):
    path = tmp_path / "t"
    pairs(("a", 1)).write.parquet(str(path))
    original_files = sorted(path.glob("*.parquet"))
    table = Table(spark, path, DAY_SCOPE_PARTITION_COLUMNS)
    extra_column_df = pairs(("b", 2)).selectExpr("'x' AS note", "v", "k")
    with pytest.raises(ValueError, match="has no column note"):
        table.append(extra_column_df)

    assert table.add_missing_columns(StructType.fromDDL("V int, note string")) == [
        "note"
    ]
    assert sorted(path.glob("*.parquet")) == original_files
    table.append(extra_column_df)
    table.append(pairs(("c", 3)))

    assert rows(spark.read.parquet(str(path))) == [
        ("a", 1, None),
        ("b", 2, "x"),
        ("c", 3, None),
    ]


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "t").read()


def test_batch_log_ignores_duplicate_and_incomplete_commits(spark, pairs, tmp_path):
    log = BatchLog(spark, tmp_path / "t", KEY_VALUE_SCHEMA)
    assert rows(log.read()) == []

    for version in (0, 1, 1):
        log.commit(pairs(("a", 1)), version)
    write_orphan_file(
        tmp_path / "t/versions-00000002-00000002-torn/part-0.parquet", k=["z"], v=[9]
    )

    assert rows(log.read()) == [("a", 1), ("a", 1)]
    assert log.next_version() == 2


def test_compaction_preserves_upserts_and_deletes(spark, pairs, tmp_path):
    table = KeyedTable(spark, tmp_path / "t", KEY_VALUE_SCHEMA, ["k"], fan_in=2)
    table.commit(pairs(("a", 1), ("b", 1), ("c", 1)))
    table.commit(pairs(("a", 2)), deleted=pairs(("b", 0)))
    assert table.superseded_folders() == []
    table.commit(pairs(("d", 3)))
    table.commit(pairs(("b", 4)))
    table.commit(pairs(("d", 5)), deleted=pairs(("c", 0)))
    table.commit(pairs(("d", 6)))

    assert rows(table.read()) == [("a", 2), ("b", 4), ("d", 6)]
    assert rows(table.read(before=3)) == [("a", 2), ("c", 1), ("d", 3)]
    lookup_keys_df = pairs(("b", 0), ("c", 0)).select("k")
    assert rows(table.read(among=lookup_keys_df)) == [("b", 4)]
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded_dirs = {Path(folder).name for folder in table.superseded_folders()}
    assert (len(active_dirs), len(superseded_dirs), active_dirs & superseded_dirs) == (
        2,
        5,
        set(),
    )


def test_many_per_key_upsert_replaces_all_rows_for_key(spark, pairs, tmp_path):
    table = KeyedTable(
        spark, tmp_path / "t", KEY_VALUE_SCHEMA, ["k"], many_per_key=True
    )
    table.commit(pairs(("a", 1), ("a", 2), ("b", 1), ("c", 1), ("c", 1)))
    table.commit(pairs(("a", 3)), deleted=pairs(("a", 0), ("b", 0)))

    assert rows(table.read()) == [("a", 3), ("c", 1), ("c", 1)]


def test_day_filter_prunes_partitions(spark, inputs, tmp_path):
    source_df = inputs.add(
        "asin_daily_history", *[asin_row("r", 1, **on(n)) for n in range(3)]
    )
    log = BatchLog(spark, tmp_path / "t", source_df.schema, fan_in=2, by_day=True)
    for _ in range(3):
        log.commit(source_df)

    filtered_df = log.read(days=Selection(days=[day(0), day(1)], first_day=day(1)))

    assert rows(filtered_df, "snapshot_date") == [(day(1),)] * 3
    assert [Path(file).parent.name for file in filtered_df.inputFiles()] == [
        f"day={day(1)}"
    ] * 2
    assert log.read().count() == 9


def test_temporary_steps_are_cleaned_up_on_exit_across_threads(spark, pairs):
    def files_exist(df):
        return Folder(spark, df.inputFiles()[0]).exists()

    with temporary_steps():
        with temporary_steps():
            (inner_df,) = run_concurrently(
                spark, [lambda: materialize(pairs(("a", 1)))]
            )
            result_df = materialize(inner_df, outlive_block=True)
        assert (files_exist(inner_df), rows(result_df)) == (False, [("a", 1)])
    assert not files_exist(result_df)


def test_preexisting_folder_cannot_be_recreated_or_removed(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    root = Folder(spark, str(tmp_path))

    with pytest.raises(FileExistsError):
        root.make("theirs")
    for folder in (root.make("ours"), root.child("theirs"), root):
        folder.remove_if_own()

    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = mock.Mock(
        **{"sparkContext.master": "yarn", "conf.get.return_value": None}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)

    cluster_session.conf.get.return_value = "hdfs:///shared"
    get_shared_dir(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_defaults_do_not_override_explicit_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")

    apply_defaults(session)

    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"
    assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "true"
