"""Label people by first name. A label is inferred from a name and is not a fact about a person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.operators.joins import lookup_join
from sharetrack.sources.inputs import read_input


def parse_name_lists(list_lines: DataFrame) -> DataFrame:
    """Parse the female and male lists into `list_name` and trimmed `first_name`, keeping blank lines."""
    return list_lines.where("list_name IN ('female', 'male')").select(
        "list_name", F.btrim("line_text", F.lit(" \t\r\n")).alias("first_name")
    )


def build_name_labels(dictionary: DataFrame, list_lines: DataFrame) -> DataFrame:
    """Build a lookup table with one `label` and `label_source` per known `first_name`.

    The manually maintained lists override the dictionary, and the male list overrides the female
    list. Otherwise, names that are ambiguous in the dictionary are labelled 'unknown'.
    """
    label_and_source_sql = """CASE
        WHEN bool_or(list_name = 'male') THEN array('male', 'male_list')
        WHEN bool_or(list_name = 'female') THEN array('female', 'female_list')
        WHEN bool_or(name_label = 'male') THEN array('male', 'dictionary')
        WHEN bool_or(name_label = 'female') THEN array('female', 'dictionary')
        ELSE array('unknown', 'ambiguous') END"""
    return (
        dictionary.unionByName(parse_name_lists(list_lines), allowMissingColumns=True)
        .groupBy("first_name")
        .agg(F.expr(label_and_source_sql).alias("verdict"))
        .selectExpr("first_name", "verdict[0] AS label", "verdict[1] AS label_source")
    )


def read_name_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the dictionary and name lists from `input_dir` and apply `build_name_labels`."""
    dictionary = read_input(spark, input_dir, "name_dictionary")
    return build_name_labels(
        dictionary, read_input(spark, input_dir, "name_list_lines")
    )


def get_unambiguous_names(dictionary: DataFrame) -> DataFrame:
    """Return the dictionary names that are unambiguously labelled 'female' or 'male'."""
    return dictionary.where("name_label IN ('female', 'male')")


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `label` and `label_source` by joining on `first_name`. Unmatched names are 'unknown'."""
    fallback_source_sql = "if(first_name != '', 'not_found', 'no_name')"
    return lookup_join(df, labels, ["first_name"], "left").withColumns(
        {
            "label": F.expr("coalesce(label, 'unknown')"),
            "label_source": F.expr(f"coalesce(label_source, {fallback_source_sql})"),
        }
    )
