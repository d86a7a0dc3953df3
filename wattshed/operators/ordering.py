"""Running aggregates, ranking and pagination over data too large to sort in a single task."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.operators import joins
from wattshed.operators.frames import alias_columns
from wattshed.operators.sizing import is_broadcastable, fits_single_task
from wattshed.operators.staging import materialize

# Slices with offset + limit up to this value use a top-k query instead of a full sort.
TOP_K_ROWS = 100_000

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding rows, or the following rows if ``ahead``.

    The current row is excluded. For an empty frame, sum returns 0 and min and max return null.
    """

    function: Literal["sum", "min", "max"]
    value: Column
    ahead: bool = False

    def total(self) -> Column:
        """Return the aggregate over an entire block."""
        return _AGGREGATES[self.function](self.value)

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the running aggregate of ``value`` within each group."""
        direction = F.desc if self.ahead else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        result = _AGGREGATES[self.function](value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(result, F.lit(0)) if self.function == "sum" else result

    def combine(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates."""
        if self.function == "sum":
            return left + F.coalesce(right, F.lit(0))
        return (
            F.least(left, right) if self.function == "min" else F.greatest(left, right)
        )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group without sorting a skewed group in a single task.

    A normal group uses one window partition. A hot group is split into blocks at sampled range
    boundaries, and each block's running values are combined with the other blocks' totals.
    """

    def build_window_columns(partition_cols: Sequence[str]) -> dict[str, Column]:
        return {
            name: agg.over(agg.value, partition_cols, order)
            for name, agg in aggregates.items()
        }

    if fits_single_task(df):
        return df.withColumns(build_window_columns(keys))
    materialized_df = materialize(
        df.withColumn("_group", F.struct(*keys) if keys else F.lit(0))
    )
    split_df = split_hot_groups(materialized_df, "_group", order)
    if split_df is None:
        return materialized_df.withColumns(build_window_columns(["_group"])).drop(
            "_group"
        )

    block_keys = ["_group", "_block"]
    carry_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
    block_totals = (
        split_df.filter("_block IS NOT NULL")
        .groupBy(*block_keys)
        .agg(*alias_columns({name: agg.total() for name, agg in carry_aggs.items()}))
    )
    carry_df = block_totals.withColumns(
        {
            name: agg.over(F.col(name), ["_group"], ["_block"])
            for name, agg in carry_aggs.items()
        }
    )
    combined_cols = {
        name: agg.combine(F.col(name), F.col(f"_carried_{name}"))
        for name, agg in aggregates.items()
    }
    return (
        split_df.withColumns(build_window_columns(block_keys))
        .join(F.broadcast(carry_df), block_keys, "left")
        .select(*df.columns, *alias_columns(combined_cols))
    )


def split_hot_groups(
    materialized_df: DataFrame, group_col: str, order: Sequence[str]
) -> DataFrame | None:
    """Split hot groups into ordered ranges numbered by ``_block``; return None if there are none.

    Each block holds about one shuffle partition's worth of rows, so the partition count bounds the
    sample size and the number of boundaries and blocks. Sampling only affects where rows are sorted.
    """
    total_rows = materialized_df.count()
    num_partitions = int(
        materialized_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_block = max(joins.ROWS_PER_SALT, total_rows // num_partitions)
    if total_rows <= rows_per_block:
        return None
    samples_per_block = min(rows_per_block, joins.SAMPLED_ROWS_PER_SALT)
    sort_key = F.struct(*order)
    boundaries = materialize(
        materialized_df.select(group_col, sort_key.alias("_place"))
        .sample(samples_per_block / rows_per_block, seed=0)
        .withColumn(
            "_turn",
            F.row_number().over(Window.partitionBy(group_col).orderBy("_place")),
        )
        .filter(F.col("_turn") % samples_per_block == 0)
        .groupBy(group_col)
        .agg(F.sort_array(F.collect_set("_place")).alias("_cuts"))
    )
    if boundaries.isEmpty():
        return None
    # Binary search for the number of boundaries below the row's sort key.
    block_index = F.aggregate(
        F.lit([1 << bit for bit in reversed(range((4 * num_partitions).bit_length()))]),
        F.lit(0),
        lambda low, step: F.when(
            F.get("_cuts", low + step - 1) < sort_key, low + step
        ).otherwise(low),
    )
    joined_df = materialized_df.join(F.broadcast(boundaries), group_col, "left")
    return joined_df.withColumn(
        "_block", F.when(F.isnotnull("_cuts"), block_index)
    ).drop("_cuts")


def with_descending_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add a global descending rank by a finite numeric column. Ties share a rank; nulls rank last.

    Only distinct values are sorted, so a heavily repeated value does not skew the sort.
    ``df`` is scanned twice, so it should be materialized.
    """
    df = df.withColumn("_place", F.coalesce(-F.col(value_col), F.lit(float("inf"))))
    ranks = with_running_aggregates(
        df.groupBy("_place").count(),
        keys=[],
        order=["_place"],
        ahead_of=RunningAggregate("sum", F.col("count")),
    ).select("_place", (F.col("ahead_of") + 1).alias(rank_col))
    if not is_broadcastable(ranks):
        ranks = materialize(ranks)
    return joins.lookup_join(df, ranks, ["_place"]).drop("_place")


def sort_with_salt(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort globally, salting with the partition ID so that ties can span multiple tasks."""
    return df.orderBy(*order, F.spark_partition_id())


def slice_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    offset: int,
    limit: int,
    *,
    top_k_rows: int = TOP_K_ROWS,
) -> DataFrame:
    """Return ``limit`` rows after skipping ``offset``, with ``row_no`` as the first column.

    Ties are broken by the remaining columns, so consecutive slices have no gaps or overlaps.
    """
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")
    end = offset + limit
    sort_col_names = {column for column in order if isinstance(column, str)}
    order = [*order, *(name for name in df.columns if name not in sort_col_names)]
    if end <= top_k_rows:
        row_no = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        numbered_df = df.orderBy(*order).limit(end).withColumn("row_no", row_no)
    else:
        numbered_df = _number_overlapping_ranges(df, order, offset, end)
    return numbered_df.filter(F.col("row_no").between(offset + 1, end)).select(
        "row_no", *df.columns
    )


def _number_overlapping_ranges(
    df: DataFrame, order: Sequence[Column | str], offset: int, end: int
) -> DataFrame:
    """Range-partition by ``order`` and number the rows of partitions that overlap the slice."""
    partitioned_df = materialize(
        df.withColumn("_split", F.spark_partition_id())
        .repartitionByRange(*order, "_split")
        .withColumn("_range", F.spark_partition_id())
    )
    range_offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    overlapping_ranges = (
        partitioned_df.groupBy("_range")
        .count()
        .withColumn("_before", range_offset)
        .filter((F.col("_before") < end) & (F.col("_before") + F.col("count") > offset))
        .select("_range", "_before")
    )
    local_row_no = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    # Safe to broadcast: there is only one range per shuffle partition.
    return partitioned_df.join(F.broadcast(overlapping_ranges), "_range").withColumn(
        "row_no", F.col("_before") + local_row_no
    )
