"""Run vectorized NumPy code over a text column in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.functions.rules import quote_identifier
from statloom.session import add_package_to_worker_path

# Target slice size. Intermediate arrays use tens of times this much memory. Texts are never split,
# so an oversized text produces an oversized slice.
SLICE_BYTES = 1 << 20
# Fixed overhead added per row, so that slices of empty texts are bounded too.
ROW_BYTES = 256
# By default Spark sends Python up to 64 MiB of text per batch, and the JVM and the worker each hold
# several copies. There is no per-UDF limit, so this is set on the session unless already configured.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * SLICE_BYTES

Columns = dict[str, object]
"""Equal-length NumPy arrays, Arrow arrays or lists, keyed by column name."""


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch by selecting, ordering and casting ``columns`` to match ``schema``."""
    arrays = [_as_array(columns[field.name], field.type) for field in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rows_as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return as_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting the byte buffer ``data`` at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over slices of consecutive rows, each totalling about ``SLICE_BYTES``."""
    sizes = (
        pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [
        F.col(quote_identifier(name))
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_text_columns(
    docs_df: DataFrame,
    func: Callable[..., Columns],
    ddl: str,
    *extra_cols: str | Column
) -> DataFrame:
    """Add the columns that ``func`` computes for each row from ``text`` and ``extra_cols``.

    Existing columns with the same names are replaced. Only the input columns leave the JVM.
    """
    _configure_arrow_batch_size(docs_df.sparkSession)
    schema = arrow_schema(ddl)

    @F.arrow_udf(ddl)
    def compute_columns(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        results = (
            func(texts[rows], *(array[rows] for array in extra_arrays))
            for rows in iter_slices(texts)
        )
        return pa.concat_arrays(
            [as_batch(result, schema).to_struct_array() for result in results]
        )

    # Wrap the UDF in a generator so it runs once, even if a downstream filter uses its results.
    fields = F.inline(
        F.array(compute_columns(F.col("text").cast("string"), *extra_cols))
    )
    return docs_df.select(*columns_except(docs_df, schema.names), fields)


def map_text_slices(
    docs_df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to the row slices of each partition, producing any number of output rows."""
    _configure_arrow_batch_size(docs_df.sparkSession)
    schema = arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        )
        return (as_batch(columns, schema) for columns in func(slices))

    return docs_df.withColumn("text", F.col("text").cast("string")).mapInArrow(
        map_partition, ddl
    )


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    add_package_to_worker_path(spark)
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def _as_array(values: object, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
