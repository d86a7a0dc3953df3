"""Schema inference and schema drift detection for landed JSON records."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.functions.dates import utc_date
from wattshed.operators.frames import evaluate_once, quote_sql_string
from wattshed.operators.staging import materialize
from wattshed.schemas import RESPONSES_TABLE
from wattshed.sources.inputs import read_input
from wattshed.sources.responses import explode_records, parse_responses

# Spark type of a JSON value, or null for a JSON null. Only integers that fit in 64 bits and are
# written without a decimal point or exponent are read as BIGINT.
_VALUE_TYPE = """
    CASE substring_index(schema_of_variant(value), '<', 1)
        WHEN 'BIGINT' THEN 'bigint'
        WHEN 'STRING' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'OBJECT' THEN 'struct'
        WHEN 'ARRAY' THEN 'array'
        ELSE IF(value IS NULL OR is_variant_null(value), NULL, 'double')
    END"""

# Least common type of all of a field's values.
_COMMON_TYPE = """
    CASE WHEN size(value_types) = 1 THEN value_types[0]
         WHEN value_types = array('bigint', 'double') THEN 'double'
         ELSE 'string' END"""

# Maps Spark type names to JSON type names where they differ.
_JSON_KINDS = {"bigint": "number", "double": "number", "struct": "object"}


def parse_record_maps(responses_df: DataFrame) -> DataFrame:
    """Parse each record into a map of field name to JSON value, with its fetch ID and timestamp."""
    return explode_record_maps(parse_responses(responses_df, "variant"))


def explode_record_maps(parsed_df: DataFrame) -> DataFrame:
    """Like :func:`parse_record_maps`, for responses whose records are already parsed as variants."""
    exploded_df = explode_records(parsed_df, "fetch_id", "fetched_at")
    record_map = F.col("record").try_cast("map<string, variant>")
    return evaluate_once(exploded_df, "record", record_map).filter("record IS NOT NULL")


def field_sql(name: str, data_type: str = "string") -> str:
    """Build SQL that extracts a record map field by case-sensitive name, or null if it is missing."""
    return f"try_cast(try_element_at(record, {quote_sql_string(name)}) AS {data_type})"


def count_value_types(records_df: DataFrame, *group_columns: str) -> DataFrame:
    """Count values by ``field_name`` and ``value_type`` within each group.

    A record with no fields is counted under a null field name, so that its group is not dropped.
    """
    fields_df = records_df.select(
        *group_columns, F.explode_outer("record").alias("field_name", "value")
    )
    return fields_df.groupBy(
        *group_columns, "field_name", F.expr(_VALUE_TYPE).alias("value_type")
    ).count()


def infer_types(type_counts_df: DataFrame, *group_columns: str | Column) -> DataFrame:
    """Return ``inferred_type``, ``non_null_values`` and the field name ``spellings`` for each group."""
    aggregated_df = (
        type_counts_df.filter("field_name IS NOT NULL")
        .groupBy(*group_columns)
        .agg(
            F.sort_array(F.collect_set("value_type")).alias("value_types"),
            F.sort_array(F.collect_set("field_name")).alias("spellings"),
            F.expr("sum(IF(value_type IS NULL, 0, count))").alias("non_null_values"),
        )
    )
    return aggregated_df.withColumn("inferred_type", F.expr(_COMMON_TYPE)).drop(
        "value_types"
    )


def build_inferred_table(
    records_df: DataFrame, text_columns: Collection[str] = ()
) -> DataFrame:
    """Flatten record maps into one row per record and one lowercase column per distinct field name.

    Names that differ only in case are merged into one column. Objects and arrays are kept as JSON
    strings, and ``text_columns`` are always strings regardless of their inferred type.
    """
    inferred_df = infer_types(
        count_value_types(records_df), F.lower("field_name").alias("name")
    )
    columns = sorted(inferred_df.collect(), key=lambda column: column.name)
    if not columns:
        raise ValueError("The records have no field names to make columns of.")

    def build_column_sql(column) -> str:
        keep_as_string = column.name in text_columns or column.inferred_type in (
            "struct",
            "array",
        )
        column_type = "string" if keep_as_string else column.inferred_type
        field_exprs = ", ".join(
            field_sql(name, column_type) for name in column.spellings
        )
        return f"coalesce({field_exprs})"

    return records_df.selectExpr(*map(build_column_sql, columns)).toDF(
        *(column.name for column in columns)
    )


def detect_schema_drift(responses_df: DataFrame) -> DataFrame:
    """Return fields added, removed or changed in JSON type since the previous fetch date with records."""
    records_df = parse_record_maps(responses_df).withColumn(
        "fetch_date", utc_date("fetched_at")
    )
    type_counts_df = materialize(count_value_types(records_df, "fetch_date"))
    json_types_df = (
        type_counts_df.filter("value_type IS NOT NULL")
        .replace(_JSON_KINDS, subset=["value_type"])
        .groupBy("fetch_date", "field_name")
        .agg(
            F.array_join(F.sort_array(F.collect_set("value_type")), ",").alias("kinds")
        )
    )
    # One row per fetch date, so the unpartitioned window and the broadcast stay small.
    date_pairs_df = F.broadcast(
        type_counts_df.select("fetch_date")
        .distinct()
        .withColumn(
            "previous_date", F.lag("fetch_date").over(Window.orderBy("fetch_date"))
        )
        .filter("previous_date IS NOT NULL")
    )
    previous_df = json_types_df.toDF("previous_date", "field_name", "old_kinds").join(
        date_pairs_df, "previous_date"
    )
    current_df = json_types_df.toDF("fetch_date", "field_name", "new_kinds").join(
        date_pairs_df, "fetch_date"
    )
    return (
        previous_df.join(current_df, ["fetch_date", "field_name"], "full")
        .filter("NOT old_kinds <=> new_kinds")
        .selectExpr(
            "fetch_date",
            "field_name",
            """CASE WHEN old_kinds IS NULL THEN 'added'
                    WHEN new_kinds IS NULL THEN 'removed'
                    ELSE 'changed' END AS change_kind""",
            "old_kinds",
            "new_kinds",
        )
    )


def source_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the least common type of each field, per fetch."""
    records_df = parse_record_maps(read_input(spark, data_dir, RESPONSES_TABLE))
    inferred_df = infer_types(
        count_value_types(records_df, "fetch_id"), "fetch_id", "field_name"
    )
    return inferred_df.select(
        "fetch_id", "field_name", "inferred_type", "non_null_values"
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema changes between fetch dates, which would break appends that use an inferred schema."""
    return detect_schema_drift(read_input(spark, data_dir, RESPONSES_TABLE))
