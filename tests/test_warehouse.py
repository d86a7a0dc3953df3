"""Tests that table writes are atomic, whether read directly or through the catalog."""

from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest

from tests.builders import row_multiset
from wattshed.files import Folder
from wattshed.operators.frames import create_literal_df
from wattshed.operators.staging import get_checkpoint_dir, staged
from wattshed.sinks import catalog
from wattshed.sinks.warehouse import Warehouse

SCHEMA = "value int, day date"
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def values(df) -> list[int]:
    return sorted(row.value for row in df.collect())


def test_append_partition_overwrite_and_full_overwrite(spark, warehouse):
    table = warehouse.table("numbers", SCHEMA, partition_by="day")
    assert not table.exists() and values(table.read()) == []

    steps = [
        (table.append, [(1, JANUARY), (2, FEBRUARY), (3, None)], [1, 2, 3]),
        (table.append, [(4, FEBRUARY)], [1, 2, 3, 4]),
        (table.replace_partitions, [(5, FEBRUARY)], [1, 3, 5]),
        (table.replace_partitions, [], [1, 3, 5]),
        (table.replace, [(6, JANUARY)], [6]),
        (table.replace, [], []),
    ]
    for write, rows, expected in steps:
        write(create_literal_df(spark, rows, SCHEMA))
        assert values(table.read()) == values(warehouse.read("numbers")) == expected


def test_failed_write_preserves_existing_rows(spark, warehouse):
    warehouse.store("numbers", spark.range(2).toDF("value"))
    failing_df = spark.range(100).selectExpr(
        "IF(id = 99, raise_error('lost'), id) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.store("numbers", failing_df)
    assert (
        values(warehouse.table("numbers").read())
        == values(warehouse.read("numbers"))
        == [0, 1]
    )
    assert values(warehouse.store("numbers", spark.range(1).toDF("value"))) == [0]


def test_table_can_be_overwritten_from_its_own_rows(spark, warehouse):
    original_df = warehouse.store("numbers", spark.range(2).toDF("value"))
    warehouse.store("numbers", original_df.selectExpr("value + 10 AS value"))
    assert values(warehouse.read("numbers")) == [10, 11]
    assert values(original_df) == [0, 1]
    (obsolete_dir,) = warehouse.table("numbers").obsolete_folders()
    assert values(spark.read.parquet(obsolete_dir)) == [0, 1]


def test_failure_between_catalog_statements_never_duplicates_or_hides_rows(
    spark, warehouse
):
    table = warehouse.table("numbers", SCHEMA, partition_by="day")
    original_sql = spark.sql
    table.append(create_literal_df(spark, [(-1, JANUARY), (-2, FEBRUARY)], SCHEMA))
    for max_statements in count():
        remaining_calls = iter(range(max_statements))
        with mock.patch.object(
            spark, "sql", lambda query: (next(remaining_calls), original_sql(query))[1]
        ):
            try:
                table.replace_partitions(
                    create_literal_df(spark, [(max_statements, JANUARY)], SCHEMA)
                )
                break
            except StopIteration:
                pass
        assert values(warehouse.read("numbers")) in (
            [-2, max_statements - 1],
            [-2, max_statements],
        )
        table.register()
    assert max_statements > 3 and values(warehouse.read("numbers")) == [
        -2,
        max_statements,
    ]


def test_uncommitted_writes_and_replaced_partitions_are_obsolete(spark, warehouse):
    table = warehouse.table("numbers", SCHEMA, partition_by="day")
    table.replace(create_literal_df(spark, [(1, JANUARY), (2, FEBRUARY)], SCHEMA))
    table.replace_partitions(create_literal_df(spark, [(3, FEBRUARY)], SCHEMA))
    table.draft(create_literal_df(spark, [(4, JANUARY)], SCHEMA))
    assert [
        values(spark.read.parquet(folder)) for folder in table.obsolete_folders()
    ] == [[2], [4]]


def test_append_checks_only_its_own_load_and_skips_empty_input(spark, warehouse):
    table = warehouse.table("numbers")
    df = spark.range(1).toDF("value")
    for _ in range(3):
        with mock.patch.object(
            Folder, "has", autospec=True, side_effect=Folder.has
        ) as mock_has:
            table.append_if_any(df)
            table.append_if_any(df.limit(0), "empty")
        assert mock_has.call_count == 1
    assert values(warehouse.read("numbers")) == [0, 0, 0] and not table.labels()


def test_labelled_append_is_idempotent(spark, warehouse):
    table = warehouse.table("numbers", "value bigint")
    for label in ("batch-1", "batch-1", "batch-10"):
        table.append(spark.range(1).toDF("value"), label)
    assert values(table.read()) == values(warehouse.read("numbers")) == [0, 0]
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1).toDF("value"), "../elsewhere")


def test_retried_append_syncs_catalog(spark, warehouse):
    table = warehouse.table("numbers")
    df = spark.range(1).toDF("value")
    with mock.patch.object(catalog, "register_folder", side_effect=ConnectionError):
        with pytest.raises(ConnectionError):
            table.append(df, "batch-1")
    table.append(df, "batch-1")
    assert values(warehouse.read("numbers")) == [0]


def test_overwrite_can_change_schema(spark, warehouse):
    warehouse.store("things", spark.range(1))
    warehouse.store("things", create_literal_df(spark, [("x",)], "`odd name.1` string"))
    assert row_multiset(warehouse.read("things")) == {("x",): 1}
    assert (
        spark.sql(f"SHOW TABLES IN {warehouse.namespace} LIKE 'things*'").count() == 2
    )


def test_existing_table_can_be_registered_in_new_namespace(spark, warehouse):
    warehouse.store("numbers", spark.range(2).toDF("value"))
    reopened = Warehouse(
        spark, warehouse.folder.location, f"{warehouse.namespace}_again"
    )
    assert not spark.catalog.databaseExists(reopened.namespace)
    reopened.table("numbers").register()
    assert values(reopened.read("numbers")) == [0, 1]


def test_catalog_entry_is_updated_when_table_location_changes(spark, warehouse):
    relocated = Warehouse(
        spark, f"{warehouse.folder.location}-moved", warehouse.namespace
    )
    for value, target in enumerate([warehouse, relocated]):
        df = create_literal_df(spark, [(value, JANUARY)], SCHEMA)
        target.table("numbers", SCHEMA, partition_by="day").append(df)
        assert values(target.read("numbers")) == [value]


def test_location_supports_special_characters(spark, tmp_path, warehouse):
    special_char_warehouse = Warehouse(
        spark, str(tmp_path / "it's here, år=2026"), warehouse.namespace
    )
    table = special_char_warehouse.table("numbers", SCHEMA, partition_by="day")
    table.append(create_literal_df(spark, [(1, JANUARY), (2, FEBRUARY)], SCHEMA))
    assert row_multiset(table.read()) == {(1, JANUARY): 1, (2, FEBRUARY): 1}
    assert values(special_char_warehouse.read("numbers")) == [1, 2]


def test_managed_table_with_same_name_is_not_dropped(spark, warehouse):
    warehouse.create_namespace()
    spark.range(3).toDF("value").write.saveAsTable(f"{warehouse.namespace}.theirs")
    other_warehouse = Warehouse(
        spark, f"{warehouse.folder.location}-other", warehouse.namespace
    )
    with pytest.raises(ValueError, match="not an external table"):
        other_warehouse.store("theirs", spark.range(1))
    assert values(warehouse.read("theirs")) == [0, 1, 2]


def test_staged_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with staged(spark.range(3)) as staged_df:
        files = [Path(uri.removeprefix("file:")) for uri in staged_df.inputFiles()]
        assert staged_df.count() == 3 and all(
            file.is_relative_to(checkpoint_dir) for file in files
        )
    assert not any(file.exists() for file in files) and Path(checkpoint_dir).is_dir()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
