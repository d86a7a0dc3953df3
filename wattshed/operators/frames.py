"""Small DataFrame and column helpers that do not require a shuffle."""

import json
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters read it instead of recomputing it.

    Predicate pushdown moves a filter below a projection by inlining the projected expression.
    Spark cannot do that with the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def stack_variants(
    label_col: str, variants: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Build a generator of one row per variant: its key as ``label_col``, then its columns."""
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(key).alias(label_col), *alias_columns(columns))
                for key, columns in variants.items()
            )
        )
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*(name.lower() for name in df.columns))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples that Spark can size and scan without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def literal_value(value: object, data_type: str) -> Column:
    """Encode nested lists and dictionaries of any size as a single constant expression."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def quote_sql_string(text: str) -> str:
    """Quote text as a SQL literal, escaping ``$`` to prevent Spark's variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
