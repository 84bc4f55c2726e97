"""Read directories of plain text files as input tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(
    spark: SparkSession, path: str, id_column: str, time_column: str
) -> DataFrame:
    """Read one row per UTF-8 file, with a path hash as its id, its modification time and `body`.

    This is the schema expected by the sheet, company file and statistics response parsers.
    Partition directories such as `sheet_kind=hires` add a column.
    """
    files = spark.read.format("binaryFile").load(path)
    columns = {
        id_column: F.xxhash64("path"),
        time_column: F.col("modificationTime").cast("timestamp_ntz"),
        "body": F.col("content").cast("string"),
    }
    return files.withColumns(columns).drop(
        "path", "modificationTime", "length", "content"
    )


def read_name_lists(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read manually maintained name files as numbered lines. `paths` maps list name to path."""

    def read_lines(list_name: str, path: str) -> DataFrame:
        text = F.regexp_replace("value", r"\A\ufeff|\n\z", "")
        return (
            spark.read.text(path, wholetext=True)
            .select(F.posexplode(F.split(text, "\n")))
            .select(F.lit(list_name), F.col("pos") + 1, "col")
            .toDF("list_name", "line_no", "line_text")
        )

    return reduce(
        DataFrame.union, (read_lines(name, path) for name, path in paths.items())
    )
