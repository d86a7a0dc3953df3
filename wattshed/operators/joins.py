"""Joins between a large, possibly skewed table and a lookup table of any size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.operators.sizing import is_broadcastable
from wattshed.operators.staging import materialize

# A hot key gets one salt value for every ROWS_PER_SALT rows.
ROWS_PER_SALT = 100_000
SAMPLED_ROWS_PER_SALT = 100

# Broadcasting this many 64-bit ids takes about 200 MB on each executor.
MAX_BROADCAST_IDS = 5_000_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key, without sending a hot key to one task.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled and hot keys,
    including null, are salted. Detecting them takes an extra scan of the join keys of ``rows``,
    so pass a materialized table rather than an expensive plan.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if is_broadcastable(lookup):
        lookup = F.broadcast(lookup)
    elif hot_keys := _find_hot_keys(rows, on):
        rows = hot_keys.split(rows, "_salt")
        lookup = hot_keys.repeat(lookup, "_salt")
        on = [*on, "_salt"]
    return equi_join(rows, lookup, on, how, nulls_match=nulls_match).drop("_salt")


def many_to_many_left_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform a left :func:`lookup_join` where the lookup may also have hot keys.

    The lookup's hot keys are salted, and each matching left row is replicated across all salts.
    """
    hot_keys = (
        None
        if is_broadcastable(lookup)
        else _find_hot_keys(lookup.dropna(subset=on), on)
    )
    if hot_keys is None:
        return lookup_join(rows, lookup, on)
    salted_lookup = hot_keys.split(lookup, "_piece").withColumn("_matched", F.lit(True))
    replicated_rows = hot_keys.repeat(rows, "_piece")
    joined = lookup_join(replicated_rows, salted_lookup, [*on, "_piece"])
    # A hot key always has matches, so drop replicas that joined to an empty salt bucket.
    return joined.filter("_matched OR _piece = 0").drop("_matched", "_piece")


def broadcast_ids_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized id column with at most ``MAX_BROADCAST_IDS`` rows.

    This is worthwhile far above Spark's broadcast threshold when each id refers to a large payload.
    """
    return F.broadcast(ids) if are_few(ids) else ids


def are_few(ids: DataFrame) -> bool:
    """Return whether a materialized id column is small enough to broadcast."""
    return is_broadcastable(ids) or ids.count() <= MAX_BROADCAST_IDS


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on columns with the same name, keeping the left side's keys and column order."""
    right_names = {key: f"_right_{key}" for key in on}
    eq_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"`{key}` {eq_op} `{right_key}`" for key, right_key in right_names.items()
    )
    joined = left.join(right.withColumnsRenamed(right_names), F.expr(condition), how)
    return joined.drop(*right_names.values())


@dataclass(frozen=True)
class _HotKeys:
    """Hot join keys and their salt counts (``_salts``). Salts start at 1; other keys get 0."""

    keys: DataFrame
    on: Sequence[str]

    def split(self, rows: DataFrame, name: str) -> DataFrame:
        """Assign each row one of its key's salts."""
        # Salting by input partition spreads even identical rows and is stable across task retries.
        return self._with_salt(
            rows, name, "coalesce(spark_partition_id() % _salts + 1, 0)"
        )

    def repeat(self, rows: DataFrame, name: str) -> DataFrame:
        """Replicate each row once for every salt of its key."""
        return self._with_salt(
            rows, name, "explode(coalesce(sequence(1, _salts), array(0)))"
        )

    def _with_salt(self, rows: DataFrame, name: str, salt_expr: str) -> DataFrame:
        with_salt_counts = equi_join(
            rows, F.broadcast(self.keys), self.on, "left", nulls_match=True
        )
        return with_salt_counts.withColumn(name, F.expr(salt_expr)).drop("_salts")


def _find_hot_keys(rows: DataFrame, on: Sequence[str]) -> _HotKeys | None:
    """Return the keys skewed enough to need salting, or ``None`` if there are none.

    Sampling affects only partitioning, never the join result. The number of keys is capped at the
    shuffle partition count, since any further key has fewer rows than an average partition. The
    result is materialized because both sides of the join must see the same keys and salt counts.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT)
    n_salts = F.least(
        F.ceil(F.count("*") / (fraction * ROWS_PER_SALT)), F.lit(4 * n_partitions)
    )
    hot_keys_df = materialize(
        rows.select(*on)
        .sample(fraction, seed=0)
        .groupBy(*on)
        .agg(n_salts.cast("int").alias("_salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(n_partitions)
    )
    return None if hot_keys_df.isEmpty() else _HotKeys(hot_keys_df, on)
