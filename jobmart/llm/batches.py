"""Apply vectorized functions to each partition in size-bounded blocks."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobmart.workspace import ship_library

# Vectorized code uses about 50x the block size in memory, and is fastest when that roughly fits in the CPU cache.
BLOCK_BYTES = 2**20
_ROW_BYTES = 256

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 3 * 2**20

Columns = Mapping[str, Any]


def with_computed_columns(
    df: DataFrame,
    input_col: Column | str,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to blocks of `input_col`, the only column sent to Python."""
    configure_python_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in blocks(batch, block_bytes):
                yield pa.record_batch(
                    dict(compute(batch[block])), arrow_schema
                ).to_struct_array()
        _release_memory()

    # Wrap the UDF in a generator to block predicate pushdown, which could otherwise evaluate it twice.
    computed_cols = inline(array(arrow_udf(process_batches, spark_schema)(input_col)))
    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in spark_schema.names
    ]
    return df.select(*passthrough_cols, computed_cols)


def map_blocks(
    df: DataFrame,
    sizing_col: str,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Map each block of rows to any number of rows matching `schema`. Block size is measured on `sizing_col`."""
    configure_python_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch[sizing_col]):
                yield pa.record_batch(dict(compute(batch[block])), arrow_schema)
        _release_memory()

    return df.mapInArrow(process_batches, schema)


def blocks(values: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return slices of about `block_bytes`, keeping strings and lists whole. Structs are sized by their first field."""
    if pa.types.is_struct(values.type):
        values = values.field(0)
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    _, starts = np.unique((np.cumsum(sizes) - sizes) // block_bytes, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(values)])


def configure_python_workers(spark: SparkSession) -> None:
    """Ship the library to Python workers and set a small Arrow batch size unless one is already configured."""
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)


def _release_memory() -> None:
    """Release unused memory to the OS. Python workers outlive their tasks, and the JVM may need the memory."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
