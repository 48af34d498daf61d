"""Distributed matrix aggregation, for statistics that need more cross products than is practical in SQL.

Each task reads its rows as NumPy blocks and reduces them to a fixed-size summary. Summaries are
merged by tree aggregation over shuffles, so the driver collects only a few regardless of the number
of rows or tasks.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from wardstat.session import PATIENT_BATCH_DEFAULTS, defaults_in_force, materialise

Summary = tuple[np.ndarray, ...]
Merge = Callable[[Summary, Summary], Summary]

# Spark caches rows and sends them to Python in batches of 10,000. This chunk size limits a batch to 10 MB.
_CELL_BYTES = 1024
_BLOCK_ROWS = 20_000
_MERGE_FAN_IN = 16
_PAYLOAD_SCHEMA = "payload binary"
# Summaries with more values than this in total are merged into one on the executors before being collected.
_MAX_UNMERGED_VALUES = 500_000


def add_summaries(left: Summary, right: Summary) -> Summary:
    """Merge two summaries by element-wise addition."""
    return tuple(a + b for a, b in zip(left, right, strict=True))


def as_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack Arrow columns of numbers or equal-length numeric lists into one matrix. Nulls become NaN."""

    def column_to_matrix(column: pa.Array) -> np.ndarray:
        flat = column.flatten() if pa.types.is_list(column.type) else column
        return (
            flat.cast(pa.float64(), safe=False)
            .to_numpy(zero_copy_only=False)
            .reshape(len(column), -1)
        )

    return np.hstack([column_to_matrix(column) for column in columns])


def _pickle_to_batch(value: object) -> pa.RecordBatch:
    return pa.record_batch({"payload": pa.array([pickle.dumps(value)], pa.binary())})


def _unpickle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator:
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch.column(0)
    )


def _gather_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    pending = []
    for batch in batches:
        pending.append(as_matrix(batch.columns))
        if sum(map(len, pending)) >= _BLOCK_ROWS:
            yield np.concatenate(pending)
            pending = []
    if pending:
        yield np.concatenate(pending)


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise blocks into fixed-size chunks for caching. A shorter chunk marks the end of each block.

    Columns that fit in int16, such as flags, ages and days, are downcast to a quarter of the size of a double.
    """
    for block in _gather_blocks(batches):
        with np.errstate(invalid="ignore"):
            int16_block = block.astype(np.int16)
        fits_int16 = (int16_block == block).all(axis=0)
        packed = pickle.dumps(
            (fits_int16, int16_block[:, fits_int16], block[:, ~fits_int16])
        )
        chunks = [
            packed[start : start + _CELL_BYTES]
            for start in range(0, len(packed) + 1, _CELL_BYTES)
        ]
        yield pa.record_batch({"payload": pa.array(chunks, pa.binary())})


def _unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    pending = []
    for chunk in (
        chunk
        for batch in batches
        for chunk in batch.column(0).to_numpy(zero_copy_only=False)
    ):
        pending.append(chunk)
        if len(chunk) < _CELL_BYTES:
            fits_int16, int16_columns, float_columns = pickle.loads(b"".join(pending))
            block = np.empty((len(int16_columns), len(fits_int16)))
            pending = []
            block[:, fits_int16], block[:, ~fits_int16] = int16_columns, float_columns
            yield block


def _reduce_summaries(summaries: Iterable[Summary], merge: Merge) -> list[Summary]:
    """Return the merged summary as a single-element list, or an empty list if there are no summaries."""
    merged = []
    for summary in summaries:
        merged = [merge(merged[0], summary) if merged else summary]
    return merged


def _select_positional_columns(df: DataFrame, expressions: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        *(f"{expression} AS x{i}" for i, expression in enumerate(expressions))
    )


@dataclass(frozen=True)
class RowBlocks:
    """A numeric table represented as distributed NumPy row blocks."""

    _source: DataFrame
    _read: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]
    _partitions: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        expressions: Sequence[str],
        num_partitions: int | None = None,
    ) -> "RowBlocks":
        """Build row blocks from SQL expressions evaluated on ``df``.

        Pass ``num_partitions`` if ``df`` comes directly from a shuffle, as counting its partitions would run the shuffle.
        """
        source = _select_positional_columns(df, expressions)
        return cls(
            source, _gather_blocks, num_partitions or source.rdd.getNumPartitions()
        )

    @classmethod
    @contextmanager
    def cached(
        cls, df: DataFrame, expressions: Sequence[str], rows: int
    ) -> Iterator["RowBlocks"]:
        """Build row blocks for repeated passes over about ``rows`` rows, cached on the executors until the context exits.

        The blocks are also checkpointed, which truncates the lineage and lets a lost executor's blocks be
        reloaded instead of recomputed.
        """
        with defaults_in_force(df.sparkSession, PATIENT_BATCH_DEFAULTS):
            checkpointed = materialise(
                _select_positional_columns(df, expressions).mapInArrow(
                    _pack_blocks, _PAYLOAD_SCHEMA
                )
            )
        num_partitions = max(
            min(checkpointed.rdd.getNumPartitions(), math.ceil(rows / _BLOCK_ROWS)), 1
        )
        blocks = checkpointed.coalesce(num_partitions).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        try:
            yield cls(blocks, _unpack_blocks, num_partitions)
        finally:
            blocks.unpersist()

    def select(self, column_indices: Sequence[int]) -> "RowBlocks":
        """Select the columns at ``column_indices`` from every block, in the given order."""
        read = self._read
        return replace(
            self,
            _read=lambda batches: (
                block.take(column_indices, axis=1) for block in read(batches)
            ),
        )

    def reduce(
        self,
        summarise: Callable[[np.ndarray], Summary],
        merge: Merge = add_summaries,
        numbers: int = 0,
    ) -> Summary | None:
        """Summarise every block and merge the results in one pass. Return None for an empty table.

        For large summaries, set ``numbers`` to the number of values per summary so the driver collects only one.
        """
        read = self._read

        def summarise_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(
                _pickle_to_batch,
                _reduce_summaries(map(summarise, read(batches)), merge),
            )

        def merge_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(
                _pickle_to_batch, _reduce_summaries(_unpickle_batches(batches), merge)
            )

        summaries = self._source.mapInArrow(summarise_partition, _PAYLOAD_SCHEMA)
        num_partitions = self._partitions
        while num_partitions > _MERGE_FAN_IN or (
            num_partitions > 1 and num_partitions * numbers > _MAX_UNMERGED_VALUES
        ):
            num_partitions = math.ceil(num_partitions / _MERGE_FAN_IN)
            summaries = summaries.repartition(num_partitions).mapInArrow(
                merge_partition, _PAYLOAD_SCHEMA
            )
        merged = _reduce_summaries(
            _unpickle_batches(summaries.toArrow().to_batches()), merge
        )
        return merged[0] if merged else None
