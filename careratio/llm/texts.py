"""Helpers for applying Python functions to whole texts in size-bounded minibatches."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Target minibatch size, chosen to keep the arrays derived from the texts small.
MINIBATCH_BYTES = 2**17

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless the session already sets a limit.

    Spark's default suits short rows. Long texts reach that limit, and each task holds several
    copies of a batch in off-heap memory.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "4m")


def to_utf8(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, empty for null. `bytes.split` and `bytes.lower` are ASCII-only."""
    return F.coalesce(text, F.lit("")).cast("binary")


def decoded(data: bytes) -> str:
    """Decode UTF-8 bytes, substituting the replacement character for malformed sequences."""
    return data.decode(errors="replace")


def iter_minibatches(
    texts: pa.Array, target_bytes: int = MINIBATCH_BYTES
) -> Iterator[list[bytes]]:
    """Yield consecutive texts in lists, flushing at `target_bytes`. Texts are never split."""
    minibatch, size = [], 0
    for text in texts:
        minibatch.append(text.as_py())
        size += len(minibatch[-1])
        if size >= target_bytes:
            yield minibatch
            minibatch, size = [], 0
    if minibatch:
        yield minibatch


def map_minibatches(
    func: Callable[[list[bytes]], Iterable], text: Column | str, result_type: str
) -> Column:
    """Apply `func` to minibatches of a text column. It must return one value per text."""
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(list(func(minibatch)), arrow_type)
            for minibatch in iter_minibatches(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return process_batch(to_utf8(text))


def map_texts(
    func: Callable[[bytes], object], text: Column | str, result_type: str
) -> Column:
    """Apply `func` to the UTF-8 bytes of each value in a text column."""
    return map_minibatches(lambda minibatch: map(func, minibatch), text, result_type)
