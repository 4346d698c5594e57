"""Distributed stochastic gradient descent by parameter averaging (McDonald, Hall and Mann, 2010)."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.ragged import bounds_from_lengths, list_array
from gleanery.llm.tasks import share

Parameters = dict[str, np.ndarray]
TrainFn = Callable[[Parameters, Iterator[pa.RecordBatch]], int]

_BLOCK_SIZE = 1024


def train_and_average(
    examples: DataFrame, initial_params: Parameters, train_fn: TrainFn
) -> Parameters:
    """Train a copy of ``initial_params`` on each partition and return the weighted average of the copies.

    ``train_fn`` updates the parameters in place and returns the number of examples seen, used as that copy's weight.
    Spark averages block by block, so no process holds more than one model. Empty input returns ``initial_params``.
    """
    shared_params = share(examples.sparkSession, initial_params)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_params = {
            name: values.copy() for name, values in shared_params.value.items()
        }
        if num_examples := train_fn(local_params, batches):
            flat_params = np.concatenate(
                [values.ravel() for values in local_params.values()]
            )
            block_starts = np.arange(0, len(flat_params), _BLOCK_SIZE)
            blocks = list_array(flat_params, np.append(block_starts, len(flat_params)))
            yield pa.record_batch(
                {
                    "first": block_starts,
                    "values": blocks,
                    "weight": np.full(len(block_starts), float(num_examples)),
                }
            )

    param_blocks = examples.mapInArrow(
        train_partition, "first bigint, values array<float>, weight double"
    )
    weighted_mean = vector_to_array(
        Summarizer.mean(array_to_vector(F.col("values")), F.col("weight")), "float32"
    )
    block_means = (
        param_blocks.groupBy("first")
        .agg(weighted_mean.alias("values"))
        .toArrow()
        .sort_by("first")
    )
    shared_params.destroy()
    if not len(block_means):
        return initial_params
    end_offsets = bounds_from_lengths(
        [values.size for values in initial_params.values()]
    )[1:]
    param_means = np.split(
        block_means["values"].combine_chunks().flatten().to_numpy(), end_offsets
    )
    return {
        name: mean.reshape(values.shape)
        for (name, values), mean in zip(initial_params.items(), param_means)
    }
