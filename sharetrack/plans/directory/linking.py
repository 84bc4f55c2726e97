"""Record linkage for rows with a missing or shared staff id or email.

The monthly statistics identify people by email, so everyone without one, or using a shared mailbox,
collapses into a single row. This job assigns a `person_id` to each affected record.

A record with an unshared staff id or email belongs to a known person. Records with neither are
matched to known people without pairwise comparison. Each record generates several match keys (the
`clue` column), such as name and team, and a match key is used only if all known records with that
key belong to one person. Each key therefore joins to at most one row, however common the name or
large the team. Unmatched records are clustered into new people using the same match keys.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.functions.dates import parse_iso_date
from sharetrack.functions.text import empty_to_null, normalise_email
from sharetrack.operators.calendar import Months
from sharetrack.operators.graph import connected_components
from sharetrack.operators.joins import lookup_join
from sharetrack.operators.sieve import KeyBloomFilter
from sharetrack.operators.spelling import one_edit_keys
from sharetrack.plans.directory.history import read_snapshots
from sharetrack.session import checkpoint, checkpoint_to_parquet

_RECORD_COLUMNS = ["ident", "email", "given_names", "surname", "team", "start_text"]
_NAME_TEAM_KEY = ["name", "team"]

# Accented characters and their unaccented equivalents.
_ACCENTED_CHARS = "áàâäãåçéèêëíìîïñóòôöõúùûüý"
_UNACCENTED_CHARS = "aaaaaaceeeeiiiinooooouuuuy"

# The fields of each match key, and the weight it adds to the match score when two records agree.
_MATCH_KEY_WEIGHTS = {
    ("name", "team"): 5,
    ("name", "start_date"): 3,
    ("first", "team", "start_date"): 2,
    ("initial", "last", "team", "start_date"): 2,
    ("name",): 1,
}
_FUZZY_MATCH_WEIGHT = 2
_MIN_MATCH_SCORE = 2


def _normalize_name(name: Column) -> Column:
    """Lowercase a name and strip accents and non-letter characters."""
    unaccented = F.translate(F.lower(name), _ACCENTED_CHARS, _UNACCENTED_CHARS)
    return empty_to_null(F.regexp_replace(unaccented, r"\P{L}+", ""))


def _build_distinct_records(snapshots: DataFrame) -> DataFrame:
    """Deduplicate records and add a `record_id` and normalised fields for matching."""
    derived_columns = {
        "record_id": F.monotonically_increasing_id(),
        "own_ident": empty_to_null("ident"),
        "own_email": normalise_email("email"),
        "first": _normalize_name(F.regexp_extract("given_names", r"[\p{L}\p{M}]+", 0)),
        "last": _normalize_name(F.col("surname")),
        "start_date": parse_iso_date("start_text"),
    }
    loaded_months = Months.of(snapshots.dropna(subset="loaded_month"), "loaded_month")
    return checkpoint_to_parquet(
        snapshots.groupBy(*_RECORD_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            loaded_months.collect("loaded_month").alias("months"),
        )
        .withColumns(derived_columns)
        .withColumn("name", F.concat("first", F.lit(" "), "last"))
        .withColumn("initial", F.substring("first", 1, 1))
    )


def _has_multiple_values(name: str) -> Column:
    return F.coalesce(F.min(name) != F.max(name), F.lit(False))


def _find_conflicting_keys(records: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the `key` values that have conflicting values in any of `columns` within a month."""
    return (
        records.where(F.isnotnull(key))
        .withColumn("month", F.explode("months"))
        .groupBy(key, "month")
        .agg(reduce(or_, map(_has_multiple_values, columns)).alias("clashes"))
        .where("clashes")
        .select(key)
    )


def _nullify_shared_keys(records: DataFrame) -> DataFrame:
    """Set `own_ident` or `own_email` to null where the value is shared by several people.

    A person has one first name and one staff id at a time. Names and ids may change over time, but
    a key also counts as shared if its first name varies along with its surname or staff id.
    """
    is_reassigned = _has_multiple_values("first") & (
        _has_multiple_values("last") | _has_multiple_values("own_ident")
    )
    is_varying = _has_multiple_values("first") | _has_multiple_values("own_ident")
    cleaned = records
    for key in ("own_ident", "own_email"):
        key_flags = records.groupBy(key).agg(
            is_reassigned.alias("changes"), is_varying.alias("varies")
        )
        varying_keys = checkpoint(key_flags.where("varies"))
        # Keys that never vary cannot conflict, so filter them out before exploding by month.
        candidates = KeyBloomFilter(varying_keys, [key]).sift(records).caught
        conflicting_keys = _find_conflicting_keys(candidates, key, "first", "own_ident")
        shared_keys = varying_keys.where("changes").select(key).union(conflicting_keys)
        shared_keys = checkpoint(
            shared_keys.distinct().withColumn("is_shared", F.lit(True))
        )
        unshared_key = F.when(F.isnull("is_shared"), F.col(key))
        flagged = lookup_join(cleaned, shared_keys, [key], "left")
        cleaned = flagged.withColumn(key, unshared_key).drop("is_shared")
    return cleaned


def _resolve_keyed_records(records: DataFrame) -> DataFrame:
    """Return the records that have an unshared staff id or email, with their `person_id`.

    Staff ids linked by a personal email resolve to one person, identified by the smallest id.
    People who never have an unshared staff id are identified by their email.
    """
    with_ident = records.where("own_ident IS NOT NULL")
    edges = checkpoint(with_ident.select("own_ident", "own_email").distinct())
    ident_lookup = checkpoint(
        connected_components(edges, "own_ident", "own_email", "person_id")
    )
    email_lookup = lookup_join(edges.dropna(), ident_lookup, ["own_ident"]).select(
        "own_email", "person_id"
    )
    email_only = records.where("own_ident IS NULL AND own_email IS NOT NULL")
    return (
        lookup_join(
            email_only, checkpoint(email_lookup.distinct()), ["own_email"], "left"
        )
        .withColumn("person_id", F.coalesce("person_id", "own_email"))
        .unionByName(lookup_join(with_ident, ident_lookup, ["own_ident"]))
    )


def _find_unique_matches(unresolved: DataFrame, known: DataFrame) -> DataFrame:
    """Return `unresolved` rows whose match key maps to exactly one known person, added as `match`."""
    match_keys = checkpoint(unresolved.select("clue").distinct())
    candidates = (
        KeyBloomFilter(match_keys, ["clue"])
        .sift(known.select("clue", "person_id"))
        .caught
    )
    person_lookup = checkpoint(
        lookup_join(candidates, match_keys, ["clue"], "left_semi")
        .groupBy("clue")
        .agg(F.min("person_id").alias("match"), F.max("person_id").alias("other"))
        .where("match = other")
        .drop("other")
    )
    return lookup_join(unresolved, person_lookup, ["clue"])


def _explode_match_keys() -> Column:
    """Generate one (`clue`, `weight`) row per match key; `clue` is null if any key field is null."""

    def build_match_key(fields: tuple[str, ...], weight: int) -> Column:
        has_all_fields = F.expr(
            " AND ".join(f"{field} IS NOT NULL" for field in fields)
        )
        key_hash = F.when(has_all_fields, F.xxhash64(F.lit(" ".join(fields)), *fields))
        return F.struct(key_hash.alias("clue"), F.lit(weight).alias("weight"))

    return F.inline(
        F.array(
            *(
                build_match_key(fields, weight)
                for fields, weight in _MATCH_KEY_WEIGHTS.items()
            )
        )
    )


def _score_exact_matches(unresolved: DataFrame, known: DataFrame) -> DataFrame:
    """Return `record_id`, `match` and `weight` for each match key that maps to a single person."""
    unresolved_keys = unresolved.select("record_id", _explode_match_keys())
    known_keys = known.select("person_id", _explode_match_keys())
    return _find_unique_matches(unresolved_keys.dropna(), known_keys.dropna()).select(
        "record_id", "match", "weight"
    )


def _add_fuzzy_match_keys(names: DataFrame, other_names: DataFrame) -> DataFrame:
    """Add match keys for joining to `other_names` in the same team at an edit distance of one.

    Names with no candidate within one character in length cannot match, so they are dropped before
    the explode.
    """
    length = F.length("name")
    candidate_lengths = other_names.select(
        "team", F.explode(F.sequence(length - 1, length + 1)).alias("length")
    )
    with_length = names.withColumn("length", length)
    return (
        lookup_join(
            with_length, candidate_lengths.distinct(), ["team", "length"], "left_semi"
        )
        .withColumn("spelling", F.explode(one_edit_keys("name")))
        .withColumn("clue", F.xxhash64("spelling", "team"))
        .select(*names.columns, "clue")
    )


def _score_fuzzy_matches(unresolved: DataFrame, known: DataFrame) -> DataFrame:
    """Score names that have no exact match in their team but are one edit from a member's name.

    Returns the same schema as `_score_exact_matches`.
    """
    known_names = checkpoint(
        known.select(*_NAME_TEAM_KEY, "person_id").dropna().distinct()
    )
    unmatched_names = checkpoint(
        unresolved.select(_NAME_TEAM_KEY)
        .dropna()
        .distinct()
        .join(
            known_names.select(_NAME_TEAM_KEY).distinct(), _NAME_TEAM_KEY, "left_anti"
        )
    )
    matches = _find_unique_matches(
        _add_fuzzy_match_keys(unmatched_names, known_names),
        _add_fuzzy_match_keys(known_names, unmatched_names),
    )
    matches = checkpoint(matches.select(*_NAME_TEAM_KEY, "match").distinct())
    matched_records = lookup_join(
        unresolved.select("record_id", *_NAME_TEAM_KEY), matches, _NAME_TEAM_KEY
    )
    return matched_records.select(
        "record_id", "match", F.lit(_FUZZY_MATCH_WEIGHT).alias("weight")
    )


def _select_best_matches(unresolved: DataFrame, known: DataFrame) -> DataFrame:
    """Select the highest-scoring known person for each unresolved record.

    The score must reach `_MIN_MATCH_SCORE` and exceed half the total across all candidates.
    """
    return (
        _score_exact_matches(unresolved, known)
        .union(_score_fuzzy_matches(unresolved, known))
        .groupBy("record_id", "match")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("record_id")
        .agg(
            F.max_by("match", "weight").alias("match"),
            F.max("weight").alias("evidence"),
            F.sum("weight").alias("all_evidence"),
        )
        .where(f"evidence >= {_MIN_MATCH_SCORE} AND 2 * evidence > all_evidence")
    )


def _assign_new_person_ids(unmatched: DataFrame) -> DataFrame:
    """Cluster unmatched records by shared match keys and assign each cluster a new `person_id`.

    Ignores keys weighted below `_MIN_MATCH_SCORE` (name alone) and keys that appear with different
    names in the same month.
    """
    hashed = unmatched.withColumn(
        "digest", F.md5(F.to_json(F.struct(*_RECORD_COLUMNS)))
    )
    match_keys = hashed.select("digest", "name", "months", _explode_match_keys())
    match_keys = match_keys.where(f"clue IS NOT NULL AND weight >= {_MIN_MATCH_SCORE}")
    ambiguous_keys = checkpoint(
        _find_conflicting_keys(match_keys, "clue", "name").distinct()
    )
    edges = lookup_join(
        match_keys.select("digest", "clue"), ambiguous_keys, ["clue"], "left_anti"
    )
    clusters = connected_components(checkpoint(edges), "digest", "clue", "first_digest")
    person_id = F.concat(F.lit("new-"), F.coalesce("first_digest", "digest"))
    clustered = hashed.join(clusters, "digest", "left")
    return clustered.select(*unmatched.columns, person_id.alias("person_id"))


def link_records(snapshots: DataFrame) -> DataFrame:
    """Return each distinct record with a missing or shared key, its person id and match method."""
    records = _nullify_shared_keys(_build_distinct_records(snapshots))
    known = checkpoint_to_parquet(_resolve_keyed_records(records))
    unresolved = checkpoint(records.where("own_ident IS NULL AND own_email IS NULL"))
    match_results = checkpoint(
        unresolved.join(_select_best_matches(unresolved, known), "record_id", "left")
    )

    def classify_key(key: str, source_value: Column) -> Column:
        null_reason = F.when(source_value.isNull(), "missing").otherwise("shared")
        return (
            F.when(F.isnull(f"own_{key}"), null_reason)
            .otherwise("own")
            .alias(f"{key}_state")
        )

    matched_by_sql = """CASE
        WHEN own_ident IS NOT NULL THEN 'ident'
        WHEN own_email IS NOT NULL THEN 'email'
        WHEN evidence IS NOT NULL THEN 'similarity'
        ELSE 'new' END"""
    return (
        known.where("own_ident IS NULL OR own_email IS NULL")
        .unionByName(match_results.where("match IS NOT NULL"), allowMissingColumns=True)
        .unionByName(_assign_new_person_ids(match_results.where("match IS NULL")))
        .select(
            *_RECORD_COLUMNS,
            "n_rows",
            classify_key("ident", empty_to_null("ident")),
            classify_key("email", normalise_email("email")),
            F.coalesce("person_id", "match").alias("person_id"),
            F.expr(matched_by_sql).alias("matched_by"),
            "evidence",
        )
    )


def link_people_without_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match rows with missing or shared emails and ids to known people by names, teams and dates.

    Each distinct record gets a `person_id`. `matched_by` is 'ident', 'email', 'similarity' (with
    the match score in `evidence`), or 'new' if no known person matches.
    """
    return link_records(read_snapshots(spark, input_dir))
