from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from siteops.storage.files import Files
from siteops.storage.scratch import materialize, new_scratch_path, temporary_folder
from siteops.storage.table import (
    SchemaMismatch,
    TableNotFound,
    TableSpec,
    partition_by_id_range,
    partition_by_month,
)
from siteops.storage.versioned import VersionedTable
from siteops.storage.views import LatestRowsView, SqlView
from siteops.storage.warehouse import Warehouse
from tests.support import assert_rows, day, frame

SPEC = TableSpec("silver", "things", ("date", "id"), partition_by_month("date"))
MAY, JUNE = day("2024-05-31"), day("2024-06-01")


@pytest.fixture
def things(spark):
    return lambda *rows: frame(spark, rows, "date date, id string, value int")


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(TableNotFound):
        warehouse.read("silver", "things")


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(warehouse, things):
    table = warehouse.table(SPEC)
    df = things((MAY, "a", 1))
    table.append(df)
    assert_rows(table.append(df.select("value", "id", "date")), [(MAY, "a", 1)])
    mismatched_dfs = [
        df.drop("value"),
        df.withColumn("extra", lit(1)),
        df.withColumn("value", lit("1")),
    ]
    for batch_df in mismatched_dfs:
        with pytest.raises(SchemaMismatch):
            table.append(batch_df)
    assert_rows(table.read(), [(MAY, "a", 1)] * 2)


@pytest.mark.parametrize("spec", [SPEC, TableSpec("gold", "unpartitioned", SPEC.key)])
def test_upsert_updates_matches_inserts_new_rows_and_preserves_others(
    warehouse, things, spec
):
    warehouse.upsert(
        spec, things((MAY, "a", 1), (JUNE, "a", 1), (JUNE, None, 1), (None, "a", 1))
    )
    merged_df = warehouse.upsert(
        spec, things((JUNE, None, None), (JUNE, "b", 2), (None, "a", 2))
    )
    unchanged_rows = [(MAY, "a", 1), (JUNE, "a", 1)]
    assert_rows(
        merged_df, [*unchanged_rows, (JUNE, None, None), (JUNE, "b", 2), (None, "a", 2)]
    )
    assert_rows(warehouse.upsert(spec, things()), merged_df)


def test_upsert_rewrites_only_affected_month_partitions(warehouse, things):
    table = warehouse.table(SPEC)
    table.upsert(things((MAY, "a", 1), (JUNE, "a", 1)))
    before_df = table.read()
    table.upsert(things((JUNE, "a", 2)))
    unchanged_files = set(before_df.inputFiles()) & set(table.read().inputFiles())
    assert unchanged_files == set(table.read({202405}).inputFiles())
    assert_rows(before_df, [(MAY, "a", 1), (JUNE, "a", 1)])


@pytest.mark.parametrize("write", ["append", "upsert", "replace"])
def test_failed_write_preserves_existing_data_and_metadata(
    spark, warehouse, things, write
):
    table = warehouse.table(SPEC)
    table.replace(things((MAY, "a", 1)), {"read_to": 1})
    failing_expr = when(col("id") == "b", raise_error("lost")).otherwise(2).cast("int")
    df = (
        things((MAY, "a", 2), (JUNE, "b", 2))
        .repartition(2)
        .withColumn("value", failing_expr)
    )
    with pytest.raises(Exception, match="lost"):
        getattr(table, write)(df, {"read_to": 2})

    reopened = Warehouse(spark, warehouse.folder).table(SPEC)
    assert_rows(reopened.read(), [(MAY, "a", 1)])
    assert reopened.note("read_to") == 1


def test_write_interrupted_before_manifest_commit_is_not_visible(
    warehouse, things, monkeypatch
):
    table = warehouse.table(SPEC)
    table.replace(things((MAY, "a", 1)))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Files, "move", raise_interrupt)
        table.upsert(things((MAY, "a", 2)))
    assert_rows(table.read(), [(MAY, "a", 1)])
    (orphaned_folder,) = table.unused_folders()
    assert not any(orphaned_folder in path for path in table.read().inputFiles())
    assert_rows(warehouse.upsert(SPEC, things((MAY, "a", 3))), [(MAY, "a", 3)])


def test_replace_parts_drops_empty_partitions_and_rejects_out_of_partition_rows(
    warehouse, things
):
    table = warehouse.table(SPEC)
    table.replace(things((MAY, "a", 1), (JUNE, "a", 1)))
    with pytest.raises(ValueError, match="202406"):
        table.replace_parts({202405}, things((JUNE, "b", 1)))
    table.replace_parts({202405}, things())
    assert table.parts() == {202406}
    assert_rows(table.read(), [(JUNE, "a", 1)])


def test_files_are_sorted_with_non_overlapping_key_ranges(spark, warehouse):
    df = spark.range(400_000).selectExpr(
        "date'2024-05-20' + int(id % 20) AS date", "md5(string(id)) AS id"
    )
    files = warehouse.replace(SPEC, df).inputFiles()
    contents = [
        pq.read_table(unquote(urlparse(file).path)).to_pydict() for file in files
    ]
    keys_per_file = sorted(
        list(zip(columns["date"], columns["id"])) for columns in contents
    )
    all_keys = [key for file_keys in keys_per_file for key in file_keys]
    assert len(files) > 2
    assert all_keys == sorted(all_keys)


def test_adopted_history_is_read_in_place_and_never_modified(
    warehouse, things, tmp_path
):
    history_path = tmp_path / "history"
    things((MAY, "a", 1)).drop("value").write.partitionBy("date").parquet(
        str(history_path)
    )
    original_files = sorted(history_path.iterdir())
    table = warehouse.table(TableSpec("staging", "things"))
    table.adopt(things().schema, str(history_path))
    table.append(things((JUNE, "b", 2)))
    assert_rows(table.read(), [(MAY, "a", None), (JUNE, "b", 2)])
    table.replace(things())
    assert sorted(history_path.iterdir()) == original_files


@pytest.mark.parametrize("name", ["..", "../up", "a b*[c]", ""])
def test_table_name_cannot_escape_layer_directory(warehouse, things, name):
    spec = TableSpec("typed", name)
    assert_rows(warehouse.replace(spec, things((MAY, "a", 1))), [(MAY, "a", 1)])
    assert Path(warehouse.table(spec).folder).resolve().parent == Path(
        warehouse.folder, "typed"
    )
    assert warehouse.table_names("typed") == [name]


def test_views_show_latest_data_to_all_readers_without_materializing(
    spark, warehouse, things
):
    warehouse.table(SPEC).append(things((MAY, "a", 1)))
    warehouse.publish_view(
        "bronze", "newest", LatestRowsView(SPEC.address, ["id"], ["value"])
    )
    warehouse.publish_view(
        "gold", "total", SqlView("SELECT sum(value) FROM bronze_newest")
    )
    warehouse.attach()
    assert_rows(spark.sql("SELECT * FROM gold_total"), [(1,)])

    reopened = Warehouse(spark, warehouse.folder)
    reopened.table(SPEC).append(things((MAY, "a", 5), (JUNE, "b", 2)))
    for run_sql in (spark.sql, warehouse.sql, reopened.sql):
        assert_rows(run_sql("SELECT *, '{}' FROM GOLD_total;"), [(7, "{}")])
    assert_rows(reopened.read("bronze", "newest"), [(MAY, "a", 5), (JUNE, "b", 2)])
    assert {path.parts[-5] for path in Path(warehouse.folder).rglob("*.parquet")} == {
        "things"
    }
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        warehouse.sql("DROP VIEW IF EXISTS gold_total")


def test_adopting_history_into_partitioned_table_is_idempotent(
    warehouse, things, tmp_path
):
    table = warehouse.table(SPEC)
    history_path = str(tmp_path / "history")
    table.append(things((JUNE, "new", 1)))
    things((MAY, "old", 1), (JUNE, "old", 1)).write.parquet(history_path)
    for _ in range(2):
        table.adopt(things().schema, history_path)
    assert table.revision() == 2
    assert_rows(table.read({202406}), [(JUNE, "new", 1), (JUNE, "old", 1)])
    assert_rows(table.read_since(1).select("id"), [("old",)] * 2)
    assert_rows(table.read_as_of(1).select("id"), [("new",)])


def test_upsert_rewrites_only_affected_id_range_partitions(spark, warehouse):
    table = warehouse.table(
        TableSpec("silver", "ids", ("id",), partition_by_id_range("id", bits=4))
    )
    table.replace(spark.range(-16, 48))
    unchanged_files = table.read(table.parts() - {1}).inputFiles()
    table.upsert(spark.range(20, 22))
    assert len(table.parts()) == 4 and set(unchanged_files) < set(
        table.read().inputFiles()
    )
    assert table.read().count() == 64


def test_versioned_merge_and_compaction_are_idempotent(warehouse, things, monkeypatch):
    monkeypatch.setattr("siteops.storage.table.APPENDS_PER_COMPACTION", 2)
    versioned_table = VersionedTable(warehouse.table(SPEC), ["value"])
    versioned_table.merge(things((JUNE, "a", 1)), 0)
    for batch_id, value in enumerate([5, 9, 7, 6, 8], start=1):
        for _ in range(2):
            versioned_table.merge(things((MAY, "a", value)), batch_id)
    assert_rows(
        versioned_table.table.read({202405}).select("value"), [(9,), (7,), (8,)]
    )
    assert_rows(versioned_table.current(), [(MAY, "a", 9), (JUNE, "a", 1)])


def test_append_once_raises_instead_of_skipping_batches_after_checkpoint_loss(
    warehouse, things
):
    table = warehouse.table(SPEC)
    table.append_once(things((MAY, "a", 1)), 5)
    with pytest.raises(ValueError, match="checkpoint"):
        table.append_once(things((MAY, "b", 1)), 0)


def test_materialize_writes_to_shared_scratch_directory(spark):
    scratch_root = urlparse(new_scratch_path(spark, "probe")).path.rpartition("/")[0]
    df = materialize(spark.range(3))
    assert all(urlparse(file).path.startswith(scratch_root) for file in df.inputFiles())
    assert_rows(df, [(0,), (1,), (2,)])


def test_temporary_folder_deletes_only_its_own_contents(spark):
    with temporary_folder(spark, "probe") as temp_dir:
        materialized_df = materialize(materialize(spark.range(3), within=temp_dir))
        assert Files(spark, temp_dir).exists(temp_dir)
    assert not Files(spark, temp_dir).exists(temp_dir)
    assert materialized_df.count() == 3
