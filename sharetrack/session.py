"""Spark session configuration and the shared checkpoint storage used to truncate lineage."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sharetrack.sources.filesystem import Location

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries keep state for every key seen, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site costs milliseconds for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share many stages and add no session artifacts, so generated code can be reused.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # JVM lowercasing is sufficient for names; ICU's tables take seconds to load.
    "spark.sql.icu.caseMappings.enabled": "false",
}

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 32

# A task falls back to sorting as soon as it reaches the concurrent writer limit.
MAX_UNSORTED_FOLDERS = _OPEN_FILES - 1

# One session entry per active unsorted write, across all threads.
_unsorted_writes: list[SparkSession] = []
_unsorted_writes_lock = threading.Lock()


def local_settings(cores: int) -> dict[str, str]:
    """Return additional settings for small inputs in local mode."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # Lets a file of a few megabytes be split across all cores.
        "spark.sql.files.openCostInBytes": "256k",
        # Otherwise every small sort or aggregation starts by allocating up to 64 MB.
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with `SETTINGS`. Master and sizing come from spark-submit or `settings`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers, so a task keeps one file open per partition directory.

    Otherwise Spark first sorts the task's rows by partition, which takes about ten times their
    Parquet size and quickly spills. A task that reaches the writer limit still sorts its remaining
    rows. A limit already configured on the session is preserved.
    """
    with _unsorted_writes_lock:
        if (
            owns_setting := spark in _unsorted_writes
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        ):
            spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
            _unsorted_writes.append(spark)
    try:
        yield
    finally:
        if owns_setting:
            with _unsorted_writes_lock:
                _unsorted_writes.remove(spark)
                if spark not in _unsorted_writes:
                    spark.conf.unset(_OPEN_FILES_SETTING)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so small ones use the cores a large one leaves idle.

    Returns their results in order. A failure is raised only after all steps have finished.
    """
    _get_checkpoint_root(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _get_checkpoint_root(spark: SparkSession) -> str:
    """This application's own folder under `spark.checkpoint.dir`.

    Only a session on one machine may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    active_dir = sc.getCheckpointDir()
    if shared_dir:
        if active_dir is None or urlsplit(shared_dir).path not in active_dir:
            sc.setCheckpointDir(shared_dir)
    elif active_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="sharetrack-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's checkpoint directory."""
    return f"{_get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def list_other_scratch_folders(spark: SparkSession) -> list[str]:
    """The folders under `spark.checkpoint.dir` in which other applications have left rows.

    They may hold names and emails. Housekeeping may remove one once its application has ended.
    """
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    data_paths = (
        Location(spark, shared_dir).find("*/{rdd,table,output}-*") if shared_dir else []
    )
    own_dir = (spark.sparkContext.getCheckpointDir() or "").rpartition("/")[2]
    return [
        f"{shared_dir}/{name}"
        for name in sorted({path.split("/")[0] for path in data_paths} - {own_dir})
    ]


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so the result survives executor loss."""
    _get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing `df` to Parquet and reading it back, for iterative algorithms.

    A regular checkpoint inherits its plan's size estimate, which every self-join squares, until
    planning takes longer than execution. Reading from Parquet resets the estimate to the real size.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
