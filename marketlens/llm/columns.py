"""Helpers for adding computed columns to a DataFrame with any schema."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.arrays import sizes_to_offsets

SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, so that slices of very short texts also have a bounded row count.
ROW_BYTES = 64


def text_column(name: str = "text") -> Column:
    """Cast a column to string, including a NullType column. Invalid UTF-8 bytes are replaced with U+FFFD."""
    return F.make_valid_utf8(F.col(name).cast("string"))


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of at most `slice_bytes`. An oversized text is kept whole in its own slice."""
    offsets = sizes_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    texts: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` as an Arrow UDF one slice at a time, so its memory use is independent of Spark's batch size."""

    @F.arrow_udf(result_type)
    def apply_by_slice(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch):
                yield func(batch[row_slice])
            # Python workers are reused across tasks and would otherwise retain freed Arrow memory in later stages.
            pa.default_memory_pool().release_unused()

    return apply_by_slice(texts)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object and its code using cloudpickle. Each worker deserializes it once and reuses it."""
    pickled = cloudpickle.dumps(model)

    class CloudpickleWrapper:
        def __reduce__(self):
            return cloudpickle.loads, (pickled,)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate `struct` once and add its fields as columns, replacing existing columns with the same names."""
    temp_col = f"_{uuid.uuid4().hex}"
    struct_df = df.select("*", struct.alias(temp_col))
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]
