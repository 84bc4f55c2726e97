"""Run vectorised Python functions over texts on Spark workers, in size-limited slices."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.session import new_scratch_path
from sharetrack.sources.filesystem import Location

# A slice needs about 20x its size in working memory. Texts above this limit get their own slice.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE = Path(__file__).parents[1]
_upload_lock = threading.Lock()
_uploaded_to: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers so they can import it without installing it.

    Also cap Arrow batches at a few slices, unless the session already sets a limit. By default
    batches reach tens of megabytes, and both the JVM and Python hold several copies in memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "7m")
    sc = spark.sparkContext
    with _upload_lock:
        if sc.applicationId in _uploaded_to:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
                )
        path = f"{new_scratch_path(spark, 'library')}.zip"
        Location(spark, path).make_file(zip_buffer.getvalue())
        sc.addPyFile(path)
        _uploaded_to.add(sc.applicationId)


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split non-null texts into slices of up to `max_bytes`. Oversized texts get a slice each."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    start = 0
    while start < len(texts):
        limit = max_bytes + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    spark: SparkSession,
    text_col: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to a non-null text column as an Arrow UDF that returns one value per text."""

    @F.arrow_udf(return_type)
    def process_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts, slice_bytes)]
        )

    prepare_workers(spark)
    return process_slices(F.make_valid_utf8(text_col))


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of `df` using `mapInArrow`. The `text` column must be non-null."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], slice_bytes):
                yield func(batch[row_slice])

    prepare_workers(df.sparkSession)
    return df.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        process_slices, schema
    )


def expand_batch(
    batch: pa.RecordBatch, parent_indices: np.ndarray, **columns
) -> pa.RecordBatch:
    """Take the rows of `batch` at `parent_indices`, drop `text` and add `columns`."""
    parent_columns = {
        name: batch[name].take(parent_indices)
        for name in batch.schema.names
        if name != "text"
    }
    return pa.record_batch(parent_columns | columns)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    ends = np.cumsum(lengths)
    indices = np.repeat(starts - (ends - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
