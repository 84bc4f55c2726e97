"""Input table schemas and readers.

Each table is a Parquet file or directory at `<input_dir>/<name>.parquet`. If that is missing, the
table is read from the raw text files in `<input_dir>/<name>`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sharetrack.sources.delimited import read_delimited
from sharetrack.sources.files import read_documents, read_name_lists
from sharetrack.sources.filesystem import Location

# The string columns of a staff directory export.
DIRECTORY_COLUMNS = (
    "ident",
    "affiliation",
    "area",
    "cluster_name",
    "team",
    "given_names",
    "surname",
    "member_type",
    "role_list",
    "remark",
    "email",
    "start_text",
    "end_text",
)
_DIRECTORY_FIELDS = ", ".join(f"{name} string" for name in DIRECTORY_COLUMNS)

INPUT_SCHEMAS = {
    "member_snapshots": f"{_DIRECTORY_FIELDS}, loaded_month date",
    "member_exports": f"{_DIRECTORY_FIELDS}, fetched_at timestamp_ntz",
    "name_dictionary": "first_name string, name_label string",
    "name_list_lines": "list_name string, line_no int, line_text string",
    "vacancy_applicants": (
        "vacancy_id bigint, job_title string, deadline_text string, n_total bigint, n_women bigint"
    ),
    "vacancy_hires": (
        "vacancy_id bigint, published_until_text string, n_total bigint, n_women bigint"
    ),
    "recruitment_sheets": (
        "sheet_id bigint, sheet_kind string, received_at timestamp_ntz, body string"
    ),
    "labour_cubes": "response_id bigint, fetched_at timestamp_ntz, body string",
    "study_admissions": (
        "programme_id bigint, admission_year int, offers_women double, offers_total double"
    ),
    "company_files": "file_id bigint, received_at timestamp_ntz, body string",
}

# Tables with one document per row, mapped to their id and timestamp columns.
_DOCUMENT_TABLES = {
    "recruitment_sheets": ("sheet_id", "received_at"),
    "labour_cubes": ("response_id", "fetched_at"),
    "company_files": ("file_id", "received_at"),
}


def input_path(input_dir: str, table: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{input_dir}/{table}.parquet"


def find_input(spark: SparkSession, input_dir: str, table: str) -> Location | None:
    """Locate an input table's Parquet data or else its raw files. Return None if neither exists."""
    candidates = Location(spark, input_path(input_dir, table)), Location(
        spark, f"{input_dir}/{table}"
    )
    return next((location for location in candidates if location.exists()), None)


def read_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    parquet_path = input_path(input_dir, table)
    raw_dir = f"{input_dir}/{table}"
    if Location(spark, parquet_path).exists() or not Location(spark, raw_dir).exists():
        return spark.read.schema(INPUT_SCHEMAS[table]).parquet(parquet_path)
    return _read_files(spark, raw_dir, table).select(
        StructType.fromDDL(INPUT_SCHEMAS[table]).names
    )


def _read_files(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    if table in _DOCUMENT_TABLES:
        return read_documents(spark, raw_dir, *_DOCUMENT_TABLES[table])
    if table == "name_list_lines":
        return read_name_lists(
            spark, {sex: f"{raw_dir}/{sex}.txt" for sex in ("female", "male")}
        )
    if table == "member_exports":
        # Each file is one export, so its modification time is the fetch time.
        modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
        return read_delimited(spark, raw_dir, _DIRECTORY_FIELDS).withColumn(
            "fetched_at", modified_at
        )
    return read_delimited(spark, raw_dir, INPUT_SCHEMAS[table])
