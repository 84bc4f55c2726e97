"""Tests for record linkage when keys are missing. All people in these tests are fictional."""

from pyspark.sql import functions as F

from sharetrack.plans.directory.history import read_snapshots
from sharetrack.plans.directory.linking import link_people_without_keys, link_records
from tests.builders import make_member, write_inputs


def test_records_link_by_strongest_match_or_get_new_ids(spark, tmp_path):
    def make_keyless_member(given_names, surname, **fields):
        fields = {"ident": None, "email": None, **fields}
        return make_member("x", given_names=given_names, surname=surname, **fields)

    rows = [
        make_member("a", given_names="Adéle", surname="Berg"),
        make_member("a", 2, given_names="Adéle", surname="Berg", ident="Z"),
        make_member("b", given_names="Bo", surname="Dal", email="post@org.example"),
        make_member("c", given_names="Kim", surname="Li", email="post@org.example"),
        make_member("d", given_names="Kim", surname="Li"),
        make_keyless_member("Adéle", "Moen", email=" A@org.example", team="Larks"),
        make_keyless_member("Adéle", "Aas", ident="Z"),
        make_keyless_member(" adele-Mi", "BERG"),
        make_keyless_member("Adel", "Berg", start_text=None),
        make_keyless_member("Kim", "Li "),
        make_keyless_member("Bo", "Dal ", team="Larks", start_text=None),
        make_keyless_member(None, None, email=""),
    ]
    result_rows = link_people_without_keys(
        spark, write_inputs(tmp_path, member_snapshots=rows)
    ).collect()
    new_ids = [row.person_id for row in result_rows if row.matched_by == "new"]
    assert len(new_ids) == len(set(new_ids)) == 3
    matches_by_name = {
        (row.given_names, row.surname): (row.person_id, row.matched_by, row.email_state)
        for row in result_rows
        if row.matched_by != "new"
    }
    assert matches_by_name == {
        ("Bo", "Dal"): ("B", "ident", "shared"),
        ("Kim", "Li"): ("C", "ident", "shared"),
        ("Adéle", "Aas"): ("A", "ident", "missing"),
        ("Adéle", "Moen"): ("A", "email", "own"),
        (" adele-Mi", "BERG"): ("A", "similarity", "missing"),
        ("Adel", "Berg"): ("A", "similarity", "missing"),
    }


def test_keyless_record_links_to_person_identified_only_by_email(spark, tmp_path):
    rows = [make_member("a", 1, ident=None), make_member("a", 2, ident="", email=None)]
    linked_df = link_people_without_keys(
        spark, write_inputs(tmp_path, member_snapshots=rows)
    )
    ids_by_match_type = dict(linked_df.select("matched_by", "person_id").collect())
    assert ids_by_match_type == {
        "email": "a@org.example",
        "similarity": "a@org.example",
    }


def collect_linked_people(spark, tmp_path, rows):
    linked_df = link_people_without_keys(
        spark, write_inputs(tmp_path, member_snapshots=rows)
    )
    return linked_df.orderBy("given_names", "team", "surname").collect()


def test_family_members_with_shared_email_are_not_merged(spark, tmp_path):
    family = [("Anna", "A", "Owls"), ("Ola", "O", "Larks"), ("Per", None, "Owls")]
    rows = [
        make_member("berg", given_names=name, ident=ident, team=team)
        for name, ident, team in family
    ]
    result_rows = collect_linked_people(spark, tmp_path, rows)
    assert [(row.person_id[:3], row.email_state) for row in result_rows] == [
        (id_prefix, "shared") for id_prefix in ("A", "O", "new")
    ]


def test_new_people_are_not_merged_on_name_alone(spark, tmp_path):
    def make_keyless_member(month_no, surname, team, start_text):
        fields = {"surname": surname, "team": team, "start_text": start_text}
        return make_member(
            "x", month_no, ident=None, email=None, given_names="Kim", **fields
        )

    rows = [
        make_keyless_member(1, "Li", "Larks", "2021-01-01"),
        make_keyless_member(1, "Li", "Owls", "2022-02-02"),
    ]
    rows.append(make_keyless_member(2, "Moe", "Owls", "2022-2-2"))
    larks_row, owls_row, renamed_row = collect_linked_people(spark, tmp_path, rows)
    assert larks_row.person_id != owls_row.person_id == renamed_row.person_id


def test_false_merge_rate_is_low_when_all_keys_are_null(spark, medium_dir):
    snapshots_df = read_snapshots(spark, medium_dir).where(
        "loaded_month = DATE '2024-06-01'"
    )
    masked_df = snapshots_df.withColumns(
        {key: F.lit(None).cast("string") for key in ("ident", "email")}
    )
    join_keys = ["given_names", "surname", "team", "start_text"]
    linked_df = snapshots_df.join(
        link_records(masked_df).select(*join_keys, "person_id"), join_keys
    )
    ident_counts = (
        linked_df.groupBy("person_id").agg(F.count_distinct("ident")).collect()
    )
    assert len(ident_counts) > 1000 and sum(
        n_idents > 1 for _, n_idents in ident_counts
    ) <= 0.005 * len(ident_counts)


def test_similarity_matching_relinks_records_with_masked_keys(spark, medium_dir):
    snapshots_df = read_snapshots(spark, medium_dir)
    in_test_month = F.expr("loaded_month = DATE '2024-06-01'")
    # Add a typo to every surname so that exact-match rules cannot use it.
    holdout_df = snapshots_df.where(in_test_month).withColumn(
        "surname", F.concat("surname", F.lit("x"))
    )
    masked_df = holdout_df.withColumns(
        {key: F.lit(None).cast("string") for key in ("ident", "email")}
    )
    linked_df = link_records(snapshots_df.where(~in_test_month).union(masked_df))

    join_keys = ["given_names", "surname", "team", "start_text"]
    keyless_df = linked_df.where("ident IS NULL AND email IS NULL")
    predictions_df = keyless_df.select(*join_keys, "person_id", "matched_by")
    true_idents_df = snapshots_df.groupBy(F.lower(F.trim("email")).alias("email")).agg(
        F.collect_set("ident").alias("idents")
    )
    rows = (
        holdout_df.join(true_idents_df, "email")
        .where("email != ''")
        .join(predictions_df, join_keys)
        .collect()
    )
    matched = [row for row in rows if row.matched_by == "similarity"]
    assert len(rows) > 1000 and len(matched) >= 0.95 * len(rows)
    assert sum(row.person_id in row.idents for row in matched) >= 0.99 * len(matched)
