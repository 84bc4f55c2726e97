"""Read and write ';'-delimited UTF-8 files with a header.

All values round-trip, including leading and trailing whitespace, quotes, backslashes and line
breaks. The only exception is the empty string, which is read back as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sharetrack.session import unsorted_writes

_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # Defaults to NUL, which the reader would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so limit the number of rows per file.
_ROWS_PER_FILE = 500_000


def write_delimited(
    df: DataFrame, path: str, partition_column: str | None = None
) -> None:
    """Write `df` to a new directory, optionally partitioned by one column."""
    writer = df.write.options(
        **_CSV_OPTIONS, lineSep="\n", emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE
    )
    with unsorted_writes(df.sparkSession):
        (writer.partitionBy(partition_column) if partition_column else writer).csv(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read with an explicit schema. A header or value that does not match it fails the job."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path)
