"""Apply Arrow kernels to size-bounded chunks of rows, passing other columns through unchanged."""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Maximum input size per kernel call, unless a single row is larger.
MAX_CHUNK_BYTES = 4 * 2**20

# Takes one Arrow array per input column and returns one array or list of the same length per output column.
Kernel = Callable[..., Sequence]

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_WHITESPACE_PATTERN = re.compile(rb"\s")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to about one chunk, unless the session already sets a limit.

    At Spark's default batch size, multiple off-heap copies of each text batch take about 150 MB per task.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        # Leave headroom, because a batch includes the row that exceeds the limit.
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, MAX_CHUNK_BYTES * 15 // 16)


def iter_batch_chunks(
    batch: pa.RecordBatch, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of a batch, each at most ``max_bytes`` unless it is a single row."""
    n_chunks = min(batch.num_rows, -(-batch.nbytes // max_bytes))
    if n_chunks <= 1:
        yield batch
        return
    rows_per_chunk = -(-batch.num_rows // n_chunks)
    for start in range(0, batch.num_rows, rows_per_chunk):
        yield from iter_batch_chunks(batch.slice(start, rows_per_chunk), max_bytes)


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    output_ddl: str,
    kernel_factory: Callable[[], Kernel],
) -> DataFrame:
    """Add the columns in ``output_ddl`` using an Arrow UDF. Each task calls ``kernel_factory`` once for its kernel."""
    limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(output_ddl)
    arrow_fields = list(to_arrow_type(output_schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for chunk in iter_batch_chunks(pa.RecordBatch.from_struct_array(batch)):
                results = zip(kernel(*chunk.columns), arrow_fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    temp_column = make_unique_column_name(df, "computed")
    input_struct = struct(
        *[column.alias(f"input_{index}") for index, column in enumerate(inputs)]
    )
    # Mark the UDF nondeterministic so the optimizer cannot inline it into a downstream filter and evaluate it twice.
    computed_df = df.withColumn(
        temp_column,
        arrow_udf(apply_kernel, output_schema).asNondeterministic()(input_struct),
    )
    return computed_df.withColumns(
        {name: col(temp_column)[name] for name in output_schema.names}
    ).drop(temp_column)


def make_unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int]
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def iter_text_chunks(text: bytes, chunk_size: int = 2**20) -> Iterator[bytes]:
    """Yield chunks of about ``chunk_size`` bytes, split at whitespace, so long texts can be tokenized incrementally."""
    start = 0
    while start < len(text):
        whitespace_match = _WHITESPACE_PATTERN.search(text, start + chunk_size)
        end = whitespace_match.end() if whitespace_match else len(text)
        yield text[start:end]
        start = end
