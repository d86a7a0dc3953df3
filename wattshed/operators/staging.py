"""Materialize intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from wattshed.files import TempDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    A single-machine session that has none gets a temporary one. A cluster must name its own,
    since no other machine could read a folder made here.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="wattshed-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(f"file://{temp_dir}")
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. The copy lasts for the application's lifetime.

    This truncates the lineage and, unlike ``checkpoint()``, gives the result accurate size
    statistics, which downstream joins use to choose a join strategy.
    """
    return _write_and_read(rows, _create_scratch_folder(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy when the ``with`` block exits."""
    folder = _create_scratch_folder(rows.sparkSession)
    try:
        yield _write_and_read(rows, folder)
    finally:
        folder.discard()


@contextmanager
def staging_area() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize` whose copies are all deleted on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(staged(rows))


def _create_scratch_folder(spark: SparkSession) -> TempDirectory:
    return TempDirectory(spark, get_checkpoint_dir(spark))


def _write_and_read(rows: DataFrame, folder: TempDirectory) -> DataFrame:
    spark = rows.sparkSession
    # Upstream shuffle files are not needed after the write, so clean them up to free disk space.
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        rows.write.mode("append").parquet(folder.location)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(rows.schema).parquet(folder.location)
