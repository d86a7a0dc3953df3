"""Test helpers for building input rows and injecting faults into jobs."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattshed.operators import joins
from wattshed.operators.frames import create_literal_df
from wattshed.schemas import RECORD_FIELDS, SCHEMAS
from wattshed.settings import CAPACITY_JOB
from wattshed.sinks.warehouse import Table

DEFAULT_MW = (0.0, 10.0, 0.0, 20.0, 10.0)
DEFAULT_UNITS = (0, 1, 0, 2, 30)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc)


def month(year_month: str) -> str:
    return f"{year_month}-01T00:00:00"


def make_fact(month_text, code, mw=DEFAULT_MW, units=DEFAULT_UNITS) -> tuple:
    return (month_text, code, *mw, *units)


def record(month_text, code, mw=DEFAULT_MW, units=DEFAULT_UNITS) -> dict:
    return dict(zip(RECORD_FIELDS, make_fact(month_text, code, mw, units)))


def body(*records, total=None) -> str:
    return json.dumps(
        {"total": len(records) if total is None else total, "records": records}
    )


def make_response(
    response_id,
    response_body,
    status=200,
    fetch_id=1,
    offset=0,
    when="2024-04-05 09:00",
) -> tuple:
    return (response_id, fetch_id, at(when), offset, status, response_body)


def make_revision(revision_id, published, fact, received=None) -> tuple:
    return (revision_id, at(published), at(received or published), *fact)


def make_log_entry(when: str, cursor: str | None, job=CAPACITY_JOB) -> tuple:
    return (job, at(when), cursor and date.fromisoformat(cursor), 1, at(when))


def municipality(code, region="North", name=None) -> tuple:
    return (
        code,
        name or f"Town {code}",
        f"By {code}",
        "R1",
        region,
        f"Region {region}",
    )


def make_df(spark, table_name: str, rows) -> DataFrame:
    return create_literal_df(spark, rows, SCHEMAS[table_name])


def write_table(path: Path, table_name: str, rows) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_inputs(output_dir: Path, rows_by_table: dict[str, list]) -> str:
    for table_name, rows in rows_by_table.items():
        write_table(output_dir / f"{table_name}.parquet", table_name, rows)
    return str(output_dir)


def row_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame into a Counter of row tuples."""
    return Counter(tuple(row) for row in df.collect())


def get_query_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@contextmanager
def nothing_is_small(spark):
    """Disable automatic broadcast joins and treat keys with more than ten rows as skewed."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with mock.patch.object(joins, "ROWS_PER_SALT", 10):
            yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@contextmanager
def stopping_before(table_name: str, occurrence: int = 1):
    """Inject a failure between writing and publishing a table load, and expect the block to raise."""
    original_publish = Table.publish
    publish_counts = Counter()

    def publish_or_fail(table, staged_load):
        name = table.qualified_name.partition(".")[2]
        publish_counts[name] += 1
        if name == table_name and publish_counts[name] == occurrence:
            raise RuntimeError("stopped by the test")
        return original_publish(table, staged_load)

    with mock.patch.object(Table, "publish", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
