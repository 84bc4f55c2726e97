"""The share of women among admission offers for computing programmes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.functions.shares import ratio_as_percent
from sharetrack.operators.composition import sum_counts
from sharetrack.plans.benchmarks.labour_market import labour_market_yearly
from sharetrack.sources.delimited import read_delimited
from sharetrack.sources.inputs import INPUT_SCHEMAS, read_input
from sharetrack.sources.registry import conform_to_schema
from sharetrack.sources.warehouse import Warehouse

# Chart legend labels for the two series.
OFFERS_SERIES = "Tilbud studieplass"
LABOUR_SERIES = "IT ansatte"

# The dashboard's manually maintained yearly percentages, starting at HARDCODED_FIRST_YEAR.
HARDCODED_FIRST_YEAR = 2005
HARDCODED_PERCENTS = (
    18.2,
    18.9,
    19.7,
    20.2,
    21.1,
    21.6,
    22.7,
    23.4,
    24.2,
    25.1,
    25.9,
    26.6,
    27.8,
    28.4,
    29.5,
    30.3,
    31.6,
    32.2,
    33.4,
    34.6,
)

_OFFER_COLUMNS = ["offers_women", "offers_total"]


def offers_by_year(admissions: DataFrame) -> DataFrame:
    """Aggregate offers by year, skipping rows where the year or either count is null or NaN."""
    complete_rows = admissions.dropna(subset=["admission_year", *_OFFER_COLUMNS])
    return sum_counts(complete_rows, ["admission_year"], _OFFER_COLUMNS).withColumns(
        {
            "pct_women": ratio_as_percent(*_OFFER_COLUMNS, decimals=1),
            "series": F.lit(OFFERS_SERIES),
        }
    )


def admissions_share(
    spark: SparkSession, input_dir: str, delimited: bool = False
) -> DataFrame:
    """Report the yearly share of women among admission offers.

    If `delimited` is set, `input_dir` is read as ';'-delimited files with a header.
    """
    if delimited:
        return offers_by_year(
            read_delimited(spark, input_dir, INPUT_SCHEMAS["study_admissions"])
        )
    return offers_by_year(read_input(spark, input_dir, "study_admissions"))


def compare_with_hardcoded(
    offers: DataFrame, first_year: int, percents: Sequence[float]
) -> DataFrame:
    """Return each hardcoded percentage with the computed value for its year and the difference."""
    hardcoded = offers.sparkSession.tvf.posexplode(F.lit(list(percents))).select(
        (F.col("pos") + first_year).alias("admission_year"),
        F.col("col").alias("typed_pct"),
    )
    computed = offers.selectExpr("admission_year", "pct_women AS computed_pct")
    joined = hardcoded.join(computed, "admission_year", "left")
    return joined.withColumn("difference", F.expr("round(computed_pct - typed_pct, 1)"))


def admissions_against_typed_series(
    spark: SparkSession,
    input_dir: str,
    first_year: int = HARDCODED_FIRST_YEAR,
    percents: Sequence[float] = HARDCODED_PERCENTS,
) -> DataFrame:
    """Reconcile a hardcoded yearly series with the admission shares computed from the data.

    Returns one row per hardcoded year, with nulls where no computed share is available.
    """
    return compare_with_hardcoded(
        admissions_share(spark, input_dir), first_year, percents
    )


def combine_series(offers: DataFrame, labour: DataFrame) -> DataFrame:
    """Combine both series in long format: one row per series for every year in either input."""
    year_columns = ["calendar_year", "admission_year", "labour_year"]
    return (
        offers.select("admission_year", F.col("pct_women").alias(OFFERS_SERIES))
        .join(
            labour.select("calendar_year", "pct_women").toDF(
                "labour_year", LABOUR_SERIES
            ),
            F.expr("admission_year = labour_year"),
            "full",
        )
        .withColumn("calendar_year", F.coalesce("admission_year", "labour_year"))
        .unpivot(year_columns, [OFFERS_SERIES, LABOUR_SERIES], "series", "pct_women")
        .select("calendar_year", "series", "pct_women", "admission_year", "labour_year")
    )


def admissions_vs_labour_chart(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build chart data comparing the yearly share of women in admission offers and software jobs.

    A year present in only one series gets a null value in the other.
    """
    offers = admissions_share(spark, input_dir)
    labour = labour_market_yearly(spark, input_dir)
    return combine_series(offers, labour)


def conform_to_registry(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    append: bool = False,
) -> DataFrame:
    """Write loosely typed admissions with their registered schema, quarantining invalid rows.

    NaN becomes null. Counts are never rounded: a row whose count is not a 64-bit integer goes to
    `quarantine/admissions`. The table is overwritten unless `append` is set.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table("admissions")
    accepted, rejected = conform_to_schema(
        read_input(spark, input_dir, "study_admissions"), table.schema
    )
    table.create()
    warehouse.save("quarantine/admissions", rejected)
    if append:
        table.append(accepted)
    else:
        table.replace(accepted)
    return table.read()
