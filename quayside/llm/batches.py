"""Helpers for running vectorized code over a DataFrame in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES = 2 << 20
# Per-row overhead added to the text size. This caps the row count when texts are short or empty.
_ROW_OVERHEAD_BYTES = 64

# Spark config for the size of the Arrow batches sent to Python. Several copies of a batch are held
# off-heap, so with long texts the 64 MB default can run a small executor out of memory.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4 << 20

TextFunction = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]


def as_binary(texts: pa.Array) -> pa.LargeBinaryArray:
    """Cast texts to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return [text.decode(errors="replace") for text in as_binary(texts).to_pylist()]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets of the value boundaries."""
    values = as_binary(texts)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array by splitting ``values`` at ``offsets``, given in elements, not bytes."""
    buffers = (offsets.astype(np.int64) * values.itemsize, np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def struct_list_array(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an array of struct lists, with one list per pair of consecutive offsets."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each start offset, followed by the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def rebatch(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = BATCH_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, each ending at the row where ``column`` reaches ``max_bytes``."""
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(as_binary(batch[column])).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < batch.num_rows:
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                batch.num_rows,
            )
            pending.append(batch.slice(start, end - start))
            remaining_bytes = remaining_bytes - (offsets[end] - offsets[start])
            start = end
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], max_bytes
    if pending:
        yield pa.concat_batches(pending)


def append_columns(
    batch: pa.RecordBatch, fields: StructType, columns: Sequence
) -> pa.RecordBatch:
    """Append arrays or lists to a batch, using the names and types of the given Spark fields."""
    for field, values in zip(fields, columns, strict=True):
        array = values if isinstance(values, pa.Array) else pa.array(values)
        batch = batch.append_column(
            field.name, array.cast(to_arrow_type(field.dataType))
        )
    return batch


def _release_memory() -> None:
    """Return unused memory to the OS. Reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on large rows, setting the session's Arrow batch size limit if unset."""
    conf = df.sparkSession.conf
    if conf.get(_TRANSFER_SETTING, None) is None:
        conf.set(_TRANSFER_SETTING, str(_TRANSFER_BYTES))
    column_names = df.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batch.rename_columns(column_names) for batch in batches)
        _release_memory()

    # Use positional column names because Spark would parse a dot in a name as a nested field.
    return df.toDF(*(f"_{index}" for index in range(len(column_names)))).mapInArrow(
        process_partition, schema
    )


def map_texts(
    docs: DataFrame,
    columns_ddl: str,
    make_text_fn: Callable[[], TextFunction],
    keep_text: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns declared in ``columns_ddl``, computed from ``text`` without a shuffle.

    ``make_text_fn`` is called at most once per task. It returns a function that maps a batch of
    complete texts to the new columns.
    """
    new_fields = StructType.fromDDL(columns_ddl)
    input_df = docs.drop(*new_fields.names)
    columns_to_drop = [] if keep_text else ["text"]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        text_fn = None
        for batch in rebatch(batches, batch_bytes):
            text_fn = text_fn or make_text_fn()
            yield append_columns(
                batch, new_fields, text_fn(batch["text"])
            ).drop_columns(columns_to_drop)

    return map_batches(
        input_df,
        process_partition,
        StructType([*input_df.drop(*columns_to_drop).schema, *new_fields]),
    )
