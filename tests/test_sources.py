"""Tests for source parsing and quarantining of invalid records. Malformed inputs are synthetic."""

import itertools
import json
import math
import os
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from sharetrack.plans.benchmarks.admissions import admissions_share
from sharetrack.plans.benchmarks.labour_cells import DIMENSIONS
from sharetrack.plans.people.labels import build_name_labels
from sharetrack.sources import cubes
from sharetrack.sources.company_files import parse_company_files
from sharetrack.sources.delimited import read_delimited, write_delimited
from sharetrack.sources.files import read_documents, read_name_lists
from sharetrack.sources.inputs import DIRECTORY_COLUMNS, INPUT_SCHEMAS, read_input
from sharetrack.sources.registry import SchemaRegistry, conform_to_schema
from sharetrack.sources.sheets import parse_sheets
from tests.builders import NAME_DICTIONARY, make_cube, make_cube_json, make_sheet
from tests.comparison import assert_same_rows

NOON_TIMESTAMP = datetime(2025, 1, 1, 12)


def flatten(spark, *bodies, **options):
    documents_df = spark.createDataFrame(list(enumerate(bodies)), "id int, body string")
    return cubes.flatten_cubes(documents_df, DIMENSIONS, **options)


@pytest.mark.parametrize(
    "code, spelling", [("251", r"2\u00351"), ("a/b", r"a\/b"), ("år", r"\u00E5r")]
)
def test_selection_matches_code_regardless_of_json_escaping(spark, code, spelling):
    template = make_cube_json([7], Yrke=["CODE"])
    bodies = [template.replace("CODE", text) for text in (code, spelling, "other")]
    cells_df, rejected_df = flatten(
        spark, *bodies, "{", selection={"occupation": [code]}
    )
    assert sorted(cells_df.select("id", "occupation_code").collect()) == [
        (0, code),
        (1, code),
    ]
    assert [row.id for row in rejected_df.collect()] == [3]


def test_cells_follow_category_index_in_row_major_order(spark):
    document = make_cube(
        [1, None, "3", 4.5], Kjonn={"2": 1, "0": 0}, Tid=["2024K2", "2024K1"]
    )
    document["dimension"]["Kjonn"]["category"]["label"] = {"0": "Begge kjønn"}
    cells_df = flatten(spark, json.dumps(document), labelled=["sex"]).accepted
    assert cells_df.select(
        "cell_no", "sex_label", "quarter_code", "cell_value"
    ).collect() == [
        (0, "Begge kjønn", "2024K2", 1.0),
        (1, "Begge kjønn", "2024K1", None),
        (2, "2", "2024K2", None),
        (3, "2", "2024K1", 4.5),
    ]


def test_sparse_and_dense_cubes_match_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(cubes, "CELLS_PER_BLOCK", 3)
    dense = [None, 1, 2, 3, None, None, None, None, None, 9, None]
    sparse = {"9": 9, "2": 2, "1": 1, "3": 3, "4": None, "05": 5, "x": 6, "11": 11}
    quarters = [f"q{n}" for n in range(len(dense))]
    bodies = (
        make_cube_json(values, Tid=quarters)
        for values in (dense, sparse, {**sparse, "0": True})
    )
    cells_df = flatten(spark, *bodies).accepted.select("quarter_code", "cell_value")
    assert_same_rows(cells_df.collect(), list(zip(quarters, dense)) * 3)


def test_malformed_cubes_are_rejected_with_reason(spark):
    expected_reasons = {
        None: "no body",
        make_cube_json([1])[:-1]: "not well-formed JSON",
        make_cube_json([1]) + "]": "not well-formed JSON",
        '{"error": "busy"}': "wrong dimensions",
        make_cube_json([1, 2], Kjonn=["1", "1"]): "codes do not match size",
        make_cube_json([1], Kjonn=["1", "2"]): "values do not match size",
        make_cube_json("[1]"): "values do not match size",
        make_cube_json([1]).replace('"size"', "'size'"): "not well-formed JSON",
        make_cube_json([1]).replace("{", '{"note": [1 2], ', 1): "not well-formed JSON",
        make_cube_json([1]) + ", {}": "not well-formed JSON",
    }
    cells_df, rejected_df = flatten(spark, *expected_reasons)
    assert dict(rejected_df.select("body", "reason").collect()) == expected_reasons
    assert cells_df.isEmpty()


def test_duplicate_json_keys_use_last_value(spark):
    document = make_cube(
        {"0": 1, "first": 2, "1": 3}, Kjonn={"0": 5, "2": 1, "first": 0}
    )
    document["dimension"]["Kjonn"]["category"]["label"] = {
        "0": "old",
        "first": "new",
        "2": None,
    }
    document["size"][-1] = 2
    body = json.dumps(document).replace('"first"', '"0"')
    body = body.replace("{", '{"note": 1, "value": [], "note": "again", ', 1)
    cells_df = flatten(spark, body, labelled=["sex"]).accepted
    assert cells_df.select("sex_label", "cell_value").collect() == [
        ("new", 2.0),
        ("2", 3.0),
    ]


def test_flattens_very_large_response(spark):
    head, tail = json.dumps({"note": "?", **make_cube([4, 1], Kjonn=["0", "2"])}).split(
        "?"
    )
    padding = F.repeat(F.lit("x"), (F.col("id") + 140_000_000).cast("int"))
    documents_df = spark.range(1).withColumn(
        "body", F.concat(F.lit(head), padding, F.lit(tail))
    )
    cells_df = cubes.flatten_cubes(documents_df, DIMENSIONS).accepted
    assert cells_df.select("sex_code", "cell_value").collect() == [
        ("0", 4.0),
        ("2", 1.0),
    ]


def test_every_sheet_and_line_is_parsed_or_quarantined(spark):
    header = "n_women;n_total;published_until_text;vacancy_id"
    bodies = [
        ("hires", make_sheet(header, "1;2;;3", "", "1;2;3", "1;x;;3")),
        ("hires", make_sheet(header + ";n_total")),
        ("hires", "short"),
        ("leavers", make_sheet(header)),
        ("hires", None),
    ]
    sheets = [(n, kind, NOON_TIMESTAMP, body) for n, (kind, body) in enumerate(bodies)]
    sheets_df = spark.createDataFrame(sheets, INPUT_SCHEMAS["recruitment_sheets"])
    accepted_df, rejected_df = parse_sheets(sheets_df)
    fields_df = accepted_df.select("line_no", "vacancy_id", "date_text", "n_women")
    assert fields_df.collect() == [(9, 3, None, 1)]
    expected = [
        (0, 11, "wrong number of fields"),
        (0, 12, "n_total is not a whole number"),
        (1, None, "header does not name each column once"),
        (2, None, "ends before the header"),
        (3, None, "unknown kind of sheet"),
        (4, None, "no body"),
    ]
    assert_same_rows(
        rejected_df.select("sheet_id", "line_no", "reason").collect(), expected
    )


def test_company_files_are_read_from_directory_and_validated(spark, tmp_path):
    lines = ["\ufeffcompany;n_total;n_women", '"Å;""B""";"7";', '"open;1;1', "C; 1;1"]
    (tmp_path / "good.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "commas.csv").write_bytes(b"company,n_total,n_women")
    files_df = read_documents(spark, str(tmp_path), "file_id", "received_at")
    accepted_df, rejected_df = parse_company_files(files_df)
    assert accepted_df.select("company", "n_total", "n_women").collect() == [
        ('Å;"B"', 7, None)
    ]
    assert dict(rejected_df.select("line_no", "reason").collect()) == {
        None: "wrong header",
        3: "not three well-quoted fields",
        4: "a count is not a whole number",
    }


def test_name_lists_override_dictionary_and_male_list_takes_precedence(spark, tmp_path):
    (tmp_path / "female").write_bytes(b"Bo \r\nJo\n")
    (tmp_path / "male").write_bytes(b"\tJo")
    lines_df = read_name_lists(
        spark, {name: str(tmp_path / name) for name in ("female", "male")}
    )
    labels_df = build_name_labels(
        spark.createDataFrame(NAME_DICTIONARY, INPUT_SCHEMAS["name_dictionary"]),
        lines_df,
    )
    expected = {"Ada": "female", "Bo": "female", "Jo": "male", "Kim": "unknown"}
    assert dict(labels_df.select("first_name", "label").collect()) == expected


@pytest.mark.parametrize(
    "table, files, columns, expected",
    [
        ("labour_cubes", {"a.json": "{}"}, ["body"], [("{}",)]),
        ("company_files", {"a.csv": "x\r\n"}, ["body"], [("x\r\n",)]),
        (
            "name_dictionary",
            {"a": "first_name;name_label\nBo;male"},
            ["name_label"],
            [("male",)],
        ),
        (
            "recruitment_sheets",
            {"sheet_kind=hires/a": "x"},
            ["sheet_kind"],
            [("hires",)],
        ),
        (
            "name_list_lines",
            {"female.txt": "Ada\n\nIda\n", "male.txt": ""},
            ["list_name", "line_no", "line_text"],
            [("female", 1, "Ada"), ("female", 2, ""), ("female", 3, "Ida")],
        ),
    ],
)
def test_input_table_can_be_read_from_raw_files(
    spark, tmp_path, table, files, columns, expected
):
    for name, text in files.items():
        (tmp_path / table / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / table / name).write_bytes(text.encode())
    df = read_input(spark, str(tmp_path), table)
    assert df.dtypes == spark.createDataFrame([], INPUT_SCHEMAS[table]).dtypes
    assert_same_rows(df.select(columns).collect(), expected)


def test_downloaded_export_uses_file_mtime_as_fetched_at(spark, tmp_path):
    export_path = tmp_path / "member_exports" / "all.csv"
    export_path.parent.mkdir()
    export_path.write_text(";".join(DIRECTORY_COLUMNS) + "\nA" + ";" * 12)
    os.utime(export_path, (0, NOON_TIMESTAMP.replace(tzinfo=UTC).timestamp()))
    exports_df = read_input(spark, str(tmp_path), "member_exports")
    assert exports_df.select("ident", "email", "fetched_at").collect() == [
        ("A", None, NOON_TIMESTAMP)
    ]


def test_delimited_files_round_trip_edge_case_values(spark, tmp_path):
    tokens = ["", " ", ";", '"', "\\", "\n", "\r", "\t", "\0", "#", "ø", "\ufeff"]
    values = {"".join(parts) for parts in itertools.product(tokens, repeat=3)}
    rows = [(value, value) for value in [*values, None, "null", "NaN", "x" * 50_000]]
    df = spark.createDataFrame(rows, "first string, last string")
    write_delimited(df, str(tmp_path / "out"))
    actual = read_delimited(spark, str(tmp_path / "out"), df.schema).collect()
    assert_same_rows(actual, [(value or None,) * 2 for value, _ in rows])


def test_admissions_can_be_read_from_delimited_files(spark, tmp_path):
    lines = [
        "programme_id;admission_year;offers_women;offers_total",
        "1;2020;1;8",
        ";2020;NaN;5",
    ]
    (tmp_path / "offers.csv").write_text("\r\n".join(lines))
    actual = admissions_share(spark, str(tmp_path), delimited=True).collect()
    assert actual == [(2020, 1.0, 8.0, 12.5, "Tilbud studieplass")]


def test_conform_to_schema_rejects_lossy_casts_and_reports_invalid_column(spark):
    types = {"n": "integer", "code": "string", "day": "date"}
    registry = SchemaRegistry(
        json.dumps({"t": [{"name": n, "type": t} for n, t in types.items()]})
    )
    valid_rows = [("2024-1-5", -1e15, 3.0), (None, 0.5, math.nan)]
    invalid_rows = [
        ("2024", 1.0, 1.0),
        *((None, 1.0, n) for n in (0.5, math.inf, 2.0**63)),
    ]
    df = spark.createDataFrame(
        valid_rows + invalid_rows, "day string, code double, n double"
    )

    accepted_df, rejected_df = conform_to_schema(df, registry.schema("t"))
    assert accepted_df.collect() == [
        (3, "-1000000000000000", date(2024, 1, 5)),
        (None, "0.5", None),
    ]
    assert [row.reason.split()[0] for row in rejected_df.collect()] == [
        "day",
        "n",
        "n",
        "n",
    ]
    with pytest.raises(ValueError, match="code"):
        conform_to_schema(df.drop("code"), registry.schema("t"))
    with pytest.raises(KeyError, match="other"):
        registry.schema("other")
