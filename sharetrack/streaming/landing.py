"""Read a landing folder as a stream and write each micro-batch with a `foreachBatch` handler.

On restart, Spark replays the micro-batch that was in progress. All handlers in this package are
idempotent, so no row is lost or duplicated. Watermarks are not used because corrections arrive
months late and must still be applied.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sharetrack.sources.filesystem import Location
from sharetrack.sources.inputs import INPUT_SCHEMAS, find_input, input_path, read_input
from sharetrack.sources.warehouse import Warehouse

# Default target number of micro-batches for processing a whole input table.
NUM_BATCHES = 3


@dataclass(frozen=True)
class Landing:
    """A landing folder for incoming Parquet files.

    With a `poll_interval` such as '5 minutes', the query keeps running. Without one, it processes
    the available files and stops, which suits scheduled jobs. `files_per_batch` is only a rate
    limit.
    """

    path: str
    files_per_batch: int | None = None
    poll_interval: str | None = None

    @classmethod
    def of_input(
        cls, warehouse: Warehouse, input_dir: str, table: str, batches: int
    ) -> "Landing":
        """Create a source that streams an input table in about `batches` micro-batches.

        A folder is streamed directly, and later runs process only its new files. Streams read whole
        files, so a single-file table is first split into a landing folder under the warehouse.
        """
        spark = warehouse.spark
        path = input_path(input_dir, table)
        if not Location(spark, path).is_folder():
            path = f"{warehouse.path}/landing/{table}"
            _copy_to_landing_once(spark, input_dir, table, path, batches)
        return cls(path, Location(spark, path).n_files() // batches + 1)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Return a streaming DataFrame over the folder, using the input table's declared schema."""
        reader = spark.readStream.schema(INPUT_SCHEMAS[table])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)

    def start(
        self,
        df: DataFrame,
        warehouse: Warehouse,
        checkpoint_name: str,
        write_batch: Callable[[Warehouse, DataFrame], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `write_batch` per micro-batch, checkpointed in the warehouse."""
        writer = (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(lambda batch, _: write_batch(warehouse, batch))
            .option(
                "checkpointLocation", f"{warehouse.path}/progress/{checkpoint_name}"
            )
        )
        if self.poll_interval:
            return writer.trigger(processingTime=self.poll_interval).start()
        return writer.trigger(availableNow=True).start()


def _copy_to_landing_once(
    spark: SparkSession, input_dir: str, table: str, path: str, batches: int
) -> None:
    """Copy a table into a landing folder idempotently, even if an earlier copy was interrupted.

    A marker file records that the current state of the source has been copied. If it is missing,
    because the source changed or a copy was interrupted, only the missing rows are appended.
    """
    df = read_input(spark, input_dir, table)
    source = find_input(spark, input_dir, table)
    marker = Location(spark, f"{path}/_landed_{source.n_bytes()}_{source.modified()}")
    if marker.exists():
        return
    rows_per_file = df.count() // (batches * spark.sparkContext.defaultParallelism) + 1
    if Location(spark, path).exists():
        df = df.exceptAll(spark.read.schema(INPUT_SCHEMAS[table]).parquet(path))
    df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(path)
    marker.make_file()
