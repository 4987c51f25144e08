"""Process Arrow batches of texts within a task, keeping memory usage low regardless of text length."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType, StructType

SLICE_BYTES = 4 << 20

SizeFunction = Callable[[pa.Array], int]

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BUFFERED_COUNTS = 1_000_000
_get_nbytes: SizeFunction = attrgetter("nbytes")


def rebatch_by_size(
    batches: Iterable[pa.Array],
    target_size: int = SLICE_BYTES,
    size: SizeFunction = _get_nbytes,
) -> Iterator[pa.Array]:
    """Split batches into arrays whose ``size`` is about ``target_size``, preserving order. Values are never split."""
    for batch in batches:
        num_slices = min(len(batch), round(size(batch) / target_size))
        if num_slices <= 1:
            yield batch
            pa.default_memory_pool().release_unused()
        else:
            offsets = np.linspace(0, len(batch), num_slices + 1).astype(int)
            yield from rebatch_by_size(
                (batch[start:end] for start, end in pairwise(offsets)),
                target_size,
                size,
            )


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: DataType | str,
    size: SizeFunction = _get_nbytes,
) -> Column:
    """Apply an Arrow function to a column. ``func`` must return one ``return_type`` value per input value."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, rebatch_by_size(batches, size=size))

    _limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter and projection that uses it.
    return arrow_udf(apply, return_type).asNondeterministic()(column)


def flat_map_arrow(
    df: DataFrame,
    column: Column | str,
    func: Callable[[pa.Array], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Flat-map an Arrow function over a column. ``func`` may return any number of rows matching ``schema``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(
            batch.column(0) for batch in batches if len(batch)
        ):
            yield from func(chunk)

    _limit_arrow_batch_size(df.sparkSession)
    return df.select(column).mapInArrow(apply, schema)


def count_items(
    texts: DataFrame,
    extract_items: Callable[[pa.Array], pa.Array],
    item_type: str,
    least_per_task: int = 1,
) -> DataFrame:
    """Return the ``count`` of each ``item`` in a single-column DataFrame of texts, pre-aggregating before the shuffle.

    If ``least_per_task`` is above one, tasks drop partial counts below it, so the final counts are lower bounds.
    """

    def merge_counts(partial_counts: list[pa.StructArray]) -> list[pa.RecordBatch]:
        table = pa.Table.from_struct_array(pa.concat_arrays(partial_counts))
        sums = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        counts = pa.table({"item": sums["values"], "count": sums["counts_sum"]})
        return counts.filter(
            pc.greater_equal(counts["count"], least_per_task)
        ).to_batches(1 << 16)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for chunk in rebatch_by_size(batch.column(0) for batch in batches):
            partial_counts.append(pc.value_counts(extract_items(chunk)))
            if sum(map(len, partial_counts)) > _MAX_BUFFERED_COUNTS:
                yield from merge_counts(partial_counts)
                partial_counts = []
        if partial_counts:
            yield from merge_counts(partial_counts)
        partial_counts.clear()
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(texts.sparkSession)
    return (
        texts.mapInArrow(count_partition, f"item {item_type}, count long")
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their boundary offsets. Texts must be non-null."""
    texts = texts.cast(pa.string())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def encode_byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent bytes into a 16-bit integer."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def split_texts(texts: pa.Array, cuts: np.ndarray) -> pa.ListArray:
    """Split each text losslessly wherever ``cuts[previous_byte, next_byte]`` is true. Texts must be non-null."""
    data, offsets = get_bytes_and_offsets(texts)
    is_start = np.empty(len(data) + 1, bool)
    is_start[1:-1] = cuts.ravel()[encode_byte_pairs(data)]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), parts
    )


def group_into_lists(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values into ``num_rows`` lists by row index. ``row_indices`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap batch bytes unless already configured. Spark defaults to 10,000 rows and holds several off-heap copies."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, SLICE_BYTES)
