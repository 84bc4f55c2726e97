"""Predict a label from the suffixes of a first name.

The model is a table of dictionary name counts by suffix and label. A name's probability starts at
the base rate and is refined by progressively longer suffixes, each weighted by how many names share
it. Because the model is only counts, leave-one-out evaluation is a subtraction, so every dictionary
name can be scored by a model that has not seen it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.operators.composition import count_by_class
from sharetrack.operators.joins import lookup_join
from sharetrack.plans.people.cleaning import read_people
from sharetrack.plans.people.labels import get_unambiguous_names
from sharetrack.plans.people.name_upkeep import find_unlabelled_names
from sharetrack.session import checkpoint
from sharetrack.sources.inputs import read_input
from sharetrack.sources.warehouse import Warehouse

MODEL = "models/name_endings"

_MAX_SUFFIX_LENGTH = 5

# Weight of the shorter suffix's estimate when smoothing a longer one, as a pseudo-count of names.
_PRIOR_WEIGHT = 10


def _explode_suffixes(names: DataFrame) -> DataFrame:
    """Explode each name into one row per suffix, from length 0 up to `_MAX_SUFFIX_LENGTH`."""
    lengths = F.sequence(
        F.lit(0), F.least(F.length("first_name"), F.lit(_MAX_SUFFIX_LENGTH))
    )
    exploded = names.withColumn("length", F.explode(lengths))
    return exploded.withColumn("ending", F.right(F.lower("first_name"), "length"))


def fit_suffix_model(labelled: DataFrame) -> DataFrame:
    """Count total and female names per suffix, from rows with `first_name` and `known_label`."""
    return count_by_class(
        _explode_suffixes(labelled), ["ending"], ["female"], label="known_label"
    )


def score_names(names: DataFrame, model: DataFrame) -> DataFrame:
    """Add `p_female` and `proposed_label`. Names with a `known_label` are scored leave-one-out."""
    suffix_counts_expr = """sort_array(collect_list(struct(
        length,
        coalesce(n_total, 0) - int(known_label IS NOT NULL) AS n_total,
        coalesce(n_female, 0) - int(known_label <=> 'female') AS n_female)))"""
    p_female = F.aggregate(
        F.expr(suffix_counts_expr),
        F.lit(0.5),
        lambda prior, counts: (counts.n_female + _PRIOR_WEIGHT * prior)
        / (counts.n_total + _PRIOR_WEIGHT),
    )
    return (
        lookup_join(_explode_suffixes(names), model, ["ending"], "left")
        .groupBy("first_name", "known_label")
        .agg(p_female.alias("p_female"))
        .withColumn("proposed_label", F.expr("if(p_female >= 0.5, 'female', 'male')"))
    )


def learn_name_labels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propose labels for unlabelled staff first names using the suffixes of dictionary names.

    The proposals are for review by the name list maintainers and are not used in any statistics.
    """
    warehouse = Warehouse(spark, output_dir)
    dictionary = read_input(spark, input_dir, "name_dictionary")
    labelled = get_unambiguous_names(dictionary).withColumnRenamed(
        "name_label", "known_label"
    )
    unlabelled = find_unlabelled_names(
        read_people(spark, input_dir, output_dir)
    ).select("first_name")
    model = warehouse.save(MODEL, fit_suffix_model(labelled))
    scored = checkpoint(
        score_names(labelled.unionByName(unlabelled, allowMissingColumns=True), model)
    )
    accuracy = scored.where("known_label IS NOT NULL").selectExpr(
        "count(*) AS n_names",
        "avg(int(proposed_label = known_label)) AS held_out_accuracy",
        "0.5 + abs(avg(int(known_label = 'female')) - 0.5) AS commoner_label_share",
    )
    warehouse.save("reports/name_label_accuracy", accuracy)
    return scored
