"""Running NumPy code in Spark tasks, on pieces of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.ragged import run_bounds

# Bytes of text, or list elements, that a task works on at once. A longer value is still taken whole.
CHUNK_SIZE = 2**20


def prefer_small_batches(spark: SparkSession) -> None:
    """Unless the session says otherwise, send Python a few chunks at a time. Both sides hold each batch in memory."""
    option = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(option, None) is None:
        spark.conf.set(option, 6 * CHUNK_SIZE)


def to_utf8(text: Column | str = "text") -> Column:
    """The bytes of a text. Null has none."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def chunk_slices(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Slices of a binary or list array that each hold about ``size`` bytes or elements."""
    length = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    ends = np.cumsum(length(values).fill_null(0).to_numpy(), dtype=np.int64)
    return (slice(start, end) for start, end in pairwise(run_bounds(ends // size)))


def map_chunks(
    function: Callable[[pa.Array], pa.Array],
    values: Column,
    returns: str,
    size: int = CHUNK_SIZE,
) -> Column:
    """The column that ``function`` computes from chunks of ``values``, as the Spark type ``returns``."""

    def on_batch(batch: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [function(batch[rows]) for rows in chunk_slices(batch, size)]
        )
        pa.default_memory_pool().release_unused()
        return results

    on_batch.__name__ = function.__name__
    # Otherwise Spark would copy the call into a filter on its result and run it twice.
    return F.arrow_udf(on_batch, returns).asNondeterministic()(values)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by ``key`` anew, so that no key is split. A key's rows must be bounded."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group = run_bounds(batch[key].to_numpy())[-2]
        if last_group:
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)


class _PickleByValue:
    """Pickles as the value that it wraps, together with the code of that value's class."""

    def __init__(self, value):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model) -> Broadcast:
    """Broadcast a model of bounded size to tasks with small batches. A Python worker unpacks it only once."""
    prefer_small_batches(spark)
    return spark.sparkContext.broadcast(_PickleByValue(model))
