"""Shared helpers for the embedding operators: vector validation and pairwise block processing.

Vectors are deduplicated by ``vec_id``, keeping the lexicographically smallest valid one.
A vector is invalid if it has no id, is null or zero, has a null or non-finite component, or does
not have the most common dimension.
"""

import io
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm.workers import make_chunked_arrow_udf
from wattshed.operators.frames import literal_value

# Arrays by name, such as the columns of a block or an index built from them.
Arrays = dict[str, np.ndarray]

_ROW_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 4096


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def prepare_vectors(df: DataFrame) -> DataFrame:
    """Return one valid double-precision ``vector`` per ``vec_id``, with its L2 ``norm``."""
    with_norm = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    ).withColumn("norm", F.expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + x * x))"))
    valid_df = with_norm.filter(
        "vec_id IS NOT NULL AND norm > 0 AND norm < double('inf')"
    )
    length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    return (
        valid_df.filter(F.size("vector") == (most_common.length if most_common else 0))
        .groupBy("vec_id")
        .agg(F.min(F.struct("vector", "norm")).alias("least"))
        .select("vec_id", "least.*")
    )


def sample_matrix(vectors: DataFrame, n_vectors: int, sample_size: int) -> np.ndarray:
    """Sample at most ``sample_size`` of the ``n_vectors`` vectors into a matrix, by id hash."""
    bucket = F.pmod(F.xxhash64("vec_id"), F.lit(n_vectors))
    sampled = (
        vectors.filter(bucket < 2 * sample_size)
        .orderBy(bucket, "vec_id")
        .limit(sample_size)
    )
    return _to_numpy(sampled.select("vector").toArrow()["vector"].combine_chunks())


def rowwise_dot(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute the dot products of rows ``left[i]`` and ``right[j]``, summing from left to right.

    Unlike matrix multiplication, this gives bit-identical results for equal vectors in any position.
    """
    dots = np.empty(len(i))
    for start in range(0, len(i), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        dots[batch] = (left[i[batch]] * right[j[batch]]).cumsum(axis=1)[:, -1]
    return dots


def make_numpy_udf(
    func: Callable[..., Sequence], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that takes NumPy arrays and returns one result per row."""
    struct_udf = make_chunked_arrow_udf(
        lambda batch: func(*map(_to_numpy, batch.flatten())),
        return_type,
        _ROW_BATCH_SIZE,
    )
    return lambda *columns: struct_udf(F.struct(*columns))


@dataclass(frozen=True)
class Blocks:
    """Rows grouped by cell id and split into blocks of bounded size, regardless of cell skew."""

    packed: DataFrame
    per_cell: Sequence[int]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        rows_per_block: int,
        build: Callable[[Arrays], Arrays] = dict,
    ) -> "Blocks":
        """Hash-partition each ``cell`` by ``vec_id`` into blocks and apply ``build`` to each.

        ``df`` should already be materialized.
        """
        sizes = dict(df.groupBy("cell").count().collect())
        cells = range(max(sizes, default=0) + 1)
        blocks_per_cell = [
            math.ceil(sizes.get(cell, 0) / rows_per_block) for cell in cells
        ]

        def serialize_block(table: pa.Table) -> pa.Table:
            content = table.drop_columns(["cell", "part"]).sort_by("vec_id")
            arrays = (_to_numpy(column.combine_chunks()) for column in content.columns)
            np.savez(
                buffer := io.BytesIO(), **build(dict(zip(content.column_names, arrays)))
            )
            return table.select(["cell", "part"])[:1].append_column(
                "block", [[buffer.getvalue()]]
            )

        partitioned = df.withColumn(
            "part",
            F.pmod(F.hash("vec_id", "cell"), _lookup_cell_count(blocks_per_cell)),
        )
        blocks = partitioned.groupBy("cell", "part")
        return cls(
            blocks.applyInArrow(serialize_block, "cell int, part int, block binary"),
            blocks_per_cell,
        )

    def meet(
        self, other: "Blocks", func: Callable[[Arrays, Arrays], Arrays], schema: str
    ) -> DataFrame:
        """Pair each block with every block of ``other`` in its cell and apply ``func`` per pair.

        A self-join processes each unordered pair once and also pairs each block with itself.
        """
        left_df = self._with_partners(other).toDF("cell", "guest", "host", "block")
        right_df = other._with_partners(self).toDF("cell", "host", "guest", "block")
        if other is self:
            left_df = left_df.filter("guest <= host")
            right_df = right_df.filter("guest <= host")

        def process_pair(left: pa.Table, right: pa.Table) -> pa.Table:
            buffers = (io.BytesIO(table["block"][0].as_py()) for table in (left, right))
            return pa.table(func(*(dict(np.load(buffer)) for buffer in buffers)))

        pair_key = ("cell", "guest", "host")
        cogrouped = left_df.groupBy(*pair_key).cogroup(right_df.groupBy(*pair_key))
        return cogrouped.applyInArrow(process_pair, schema)

    def _with_partners(self, other: "Blocks") -> DataFrame:
        n_partners = _lookup_cell_count(other.per_cell)
        partner_id = F.explode(
            F.when(n_partners > 0, F.sequence(F.lit(0), n_partners - 1))
        )
        return self.packed.select("cell", "part", partner_id, "block")


def _lookup_cell_count(blocks_per_cell: Sequence[int]) -> Column:
    return F.get(literal_value(blocks_per_cell, "array<int>"), F.col("cell"))


def _to_numpy(column: pa.Array) -> np.ndarray:
    """Convert a numeric column to a 1-D array, or a column of equal-length lists to a matrix."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy().reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)
