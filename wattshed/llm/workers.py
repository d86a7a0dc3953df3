"""Utilities for running Python UDFs in Spark tasks with bounded memory."""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from typing import Any, Generic, TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

T = TypeVar("T")


def make_chunked_arrow_udf(
    func: Callable[[pa.Array], Sequence | pa.Array],
    return_type: str,
    chunk_size: int = 128,
) -> Callable[[Column], Column]:
    """Create a UDF from a function that takes an Arrow array.

    Each batch is processed ``chunk_size`` rows at a time to keep intermediate copies small.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                yield pa.array(func(batch.slice(start, chunk_size)), arrow_type)

    return F.arrow_udf(apply, spark_type)


def make_scalar_udf(
    func: Callable[[Any], Any], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow-batched UDF from a function that takes a single value."""
    return make_chunked_arrow_udf(
        lambda values: list(map(func, values.to_pylist())), return_type
    )


class WorkerSingleton(Generic[T]):
    """An object built lazily from broadcast data on each Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[..., T], *arguments: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class WordCache(dict):
    """Memoizes a function's results for at most ``capacity`` short words.

    Frequent words tend to appear first, so a full cache evicts only the newest eighth of its
    entries. It is periodically cleared in case the corpus vocabulary has shifted.
    """

    LONGEST_WORD = 64
    _TRIMS_PER_FRESH_START = 64

    def __init__(self, compute: Callable[[Any], Any], capacity: int):
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._trims = 0

    def __missing__(self, word):
        result = self._compute(word)
        if len(word) <= self.LONGEST_WORD:
            if len(self) >= self._capacity:
                self._trim()
            self[word] = result
        return result

    def _trim(self) -> None:
        self._trims += 1
        n_retained = (
            len(self) * 7 // 8 if self._trims % self._TRIMS_PER_FRESH_START else 0
        )
        words = list(islice(self, n_retained))
        results = list(islice(self.values(), n_retained))
        self.clear()
        self.update(zip(words, results))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Name the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return os.path.join(tokenizer_dir, filename)
