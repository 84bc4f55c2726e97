"""Maintain the recruitment file, which joins applicant and hire counts by vacancy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.functions.text import empty_to_null
from sharetrack.operators.dedup import keep_greatest, nulls_greatest
from sharetrack.operators.joins import equi_join, lookup_join
from sharetrack.session import checkpoint
from sharetrack.sources.delimited import read_delimited
from sharetrack.sources.inputs import read_input
from sharetrack.sources.sheets import HEADINGS, parse_sheets
from sharetrack.sources.tables import Table
from sharetrack.sources.warehouse import Warehouse

_FILE_SCHEMA = """
    vacancy_id bigint, job_title string, deadline_text string, applicants_total bigint,
    applicants_women bigint, published_until_text string, hires_total bigint, hires_women bigint"""


def read_sheet(
    spark: SparkSession, input_dir: str, sheet_kind: str, output_dir: str | None = None
) -> DataFrame:
    """Read the 'applicants' or 'hires' sheet.

    Prefers the upserted table in the output or input directory, and falls back to the raw input.
    """
    for directory in filter(None, (output_dir, input_dir)):
        table = Warehouse(spark, directory).table(sheet_kind)
        if table.exists():
            return table.read().select(*HEADINGS[sheet_kind].values())
    return read_input(spark, input_dir, f"vacancy_{sheet_kind}")


def nullify_empty_strings(applicants: DataFrame) -> DataFrame:
    """Replace empty job titles and deadlines with null."""
    cleaned_columns = {
        name: empty_to_null(name) for name in ("job_title", "deadline_text")
    }
    return applicants.withColumns(cleaned_columns)


def applicant_count_order() -> list[Column]:
    """Return the sort keys for a vacancy's interim counts. Nulls rank above any number."""
    return nulls_greatest("n_total", "n_women", "deadline_text", "job_title")


def select_largest_applicant_counts(applicants: DataFrame) -> DataFrame:
    """Deduplicate by vacancy, keeping the largest applicant count. Null IDs form one vacancy."""
    return keep_greatest(
        nullify_empty_strings(applicants), ["vacancy_id"], applicant_count_order()
    )


def merge_sheets(applicants: DataFrame, hires: DataFrame) -> DataFrame:
    """Left join each vacancy's largest applicant count to its hire rows.

    Implemented as an inner join plus an anti join, because the right side may be skewed and a left
    outer join cannot split that side across tasks.
    """
    join_keys = ["vacancy_id"]
    vacancies = checkpoint(
        select_largest_applicant_counts(applicants).selectExpr(
            *join_keys,
            "job_title",
            "deadline_text",
            "n_total AS applicants_total",
            "n_women AS applicants_women",
        )
    )
    hires = hires.selectExpr(
        *join_keys,
        "nullif(published_until_text, '') AS published_until_text",
        "n_total AS hires_total",
        "n_women AS hires_women",
    )
    matched = lookup_join(hires, vacancies, join_keys, nulls_match=True)
    unmatched = equi_join(
        vacancies,
        hires.select(join_keys).distinct(),
        join_keys,
        "left_anti",
        nulls_match=True,
    )
    return unmatched.unionByName(matched, allowMissingColumns=True)


def read_merged_sheets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the latest sheets from the given directories and join them with `merge_sheets`."""
    sheets = {
        sheet_kind: read_sheet(spark, input_dir, sheet_kind, output_dir)
        for sheet_kind in HEADINGS
    }
    return merge_sheets(**sheets)


def read_recruitment_file(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Read the stored recruitment file, building it first if it does not exist."""
    if path := warehouse.folder("recruitment_file").current():
        return read_delimited(warehouse.spark, path, _FILE_SCHEMA)
    return merge_applicants_hires(warehouse.spark, input_dir, warehouse.path)


def merge_applicants_hires(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the applicants and hires sheets into the delimited recruitment file.

    Returns the rows read back from the file. Hires without applicants are dropped. Text fields are
    not parsed and counts are not validated.
    """
    merged = read_merged_sheets(spark, input_dir, output_dir)
    return Warehouse(spark, output_dir).save_delimited("recruitment_file", merged)


def read_recruitment_sheets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming recruitment sheets into typed rows and quarantine malformed input.

    Columns are identified by the header row below the preamble. Rejected sheets and lines are
    written to `quarantine/recruitment_sheets` with the reason.
    """
    parsed, rejected = parse_sheets(read_input(spark, input_dir, "recruitment_sheets"))
    Warehouse(spark, output_dir).save("quarantine/recruitment_sheets", rejected)
    return parsed.drop("received_at", "line")


def filter_newer_vacancies(table: Table, incoming: DataFrame) -> DataFrame:
    """Return each vacancy's rows from its latest incoming sheet, if newer than the stored version.

    Stored rows record their source sheet, so late-arriving or replayed sheets overwrite nothing.
    """
    sheet_version = F.struct("received_at", "sheet_id")
    incoming_versions = checkpoint(
        incoming.groupBy("vacancy_id").agg(F.max(sheet_version).alias("newest"))
    )
    stored_versions = (
        table.read(wanted=incoming_versions)
        .groupBy("vacancy_id")
        .agg(F.max(sheet_version).alias("stored"))
    )
    newer_versions = incoming_versions.join(
        stored_versions, "vacancy_id", "left"
    ).where("stored IS NULL OR newest > stored")
    candidates = lookup_join(
        incoming, checkpoint(newer_versions.drop("stored")), ["vacancy_id"]
    )
    return candidates.where(sheet_version == F.col("newest"))


def upsert_recruitment_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming sheets into the stored tables and refresh the recruitment file.

    The stored tables are initialized from the two input tables. The latest sheet containing a
    vacancy replaces all of that vacancy's rows, so the upsert is idempotent and order-independent.
    """
    warehouse = Warehouse(spark, output_dir)
    parsed, rejected = parse_sheets(read_input(spark, input_dir, "recruitment_sheets"))
    parsed = checkpoint(parsed)
    null_id_rows = parsed.where("vacancy_id IS NULL").withColumn(
        "reason", F.lit("no vacancy_id")
    )
    quarantined = rejected.union(null_id_rows.select(rejected.columns))
    warehouse.save("quarantine/recruitment_sheets", quarantined)

    sheets = {}
    for sheet_kind, column_mapping in HEADINGS.items():
        table = warehouse.table(sheet_kind)
        if not table.exists():
            initial_rows = read_input(spark, input_dir, f"vacancy_{sheet_kind}")
            table.replace(
                table.read().unionByName(initial_rows, allowMissingColumns=True)
            )
        incoming = parsed.where(
            (F.col("sheet_kind") == sheet_kind) & F.isnotnull("vacancy_id")
        )
        table.append(
            filter_newer_vacancies(table, incoming.withColumnsRenamed(column_mapping))
        )
        sheets[sheet_kind] = table.read()
    return warehouse.save_delimited("recruitment_file", merge_sheets(**sheets))
