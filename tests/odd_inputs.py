"""Generate small versions of all input tables, sampling few edge-case values to force collisions.

All data is synthetic, including the deliberately malformed dates, lines and documents.
"""

import json
import math
import random
from datetime import datetime
from pathlib import Path

from tests.builders import (
    make_cube,
    make_cube_json,
    make_member,
    month,
    make_sheet,
    write_inputs,
)

_MONTHS = [-1, 0, 1, 2, 4, 5, 8, 9, 11, 12]
_AREAS = (
    ["North"] * 5 + ["South"] * 4 + ["north", "North ", "", None, "Ａrea", "😀 area"]
)
_NAMES = [
    "Ada",
    "Bo",
    "Bo",
    "Bo",
    "Kim",
    "Ada-Bo",
    "Bo Ada",
    " Ada",
    "ada",
    "Adå",
    "Eli",
    "Jo",
]
_NAMES += ["Ada Lu", "Ådå", "B😀", "Bob", "o", "Noor", "", None]
_ROLES = ["Utvikler"] * 8 + [
    "Tech lead",
    "Senior Utvikler",
    "Jurist",
    "Utvikler (mobil)",
    "vakt)",
]
_ROLES += [
    "",
    " Jurist",
    "Sr. los",
    "Srx los",
    "Jurist|Tech",
    "^Tech",
    "list?e",
    "lise",
    "[UJ]",
]
_ROLES += ["LEAD/x", "leader", "ålead", "a\nb", "r$", ".NET", "*"]
_START_DATES = ["2020-01-01"] * 22 + [
    "2023-11-1",
    "2023-11-01",
    "2023-12-15",
    "2024-3-9",
    "2024-05-01",
]
_START_DATES += [
    None,
    "",
    "2023-02-29",
    "2019",
    " 2020-01-01",
    "2020-01-01\n",
    "٢٠٢٠-01-01",
]
_END_DATES = [None] * 24 + [
    "",
    "2024-02-01",
    "2024-4-20",
    "9999-12-31",
    "2019-01-01",
    "0000-00-00",
    "x",
]
_DEADLINES = [
    "05.01.2020",
    "5.1.2020",
    "31.12.2023",
    "1.7.2024",
    "29.02.2023",
    "1.3.19",
    "",
    None,
]
_DEADLINES += ["2020-06-15", "1.1.2020 "]
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "null",
    "NaN",
    'a;"b"',
    '""',
    "x\\",
    '\\"',
    "a\r\nb",
    "a\nb\n",
    "\r",
    "#1",
]


def _generate_directory(rng: random.Random) -> list[dict]:
    rows = []
    for person_id in range(90):
        person_fields = {
            "given_names": rng.choice(_NAMES),
            "surname": rng.choice(["Berg", "Dal", "Li", None]),
            "member_type": rng.choice(
                ["internal"] * 4 + ["external", "Internal", None]
            ),
        }
        if rng.random() < 0.2:
            person_fields["email"] = rng.choice(
                [None, "", "post@org.example", " POST@org.example "]
            )
        if rng.random() < 0.1:
            person_fields["ident"] = rng.choice([None, "", "P1"])
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            membership = {}
            for month_no in _MONTHS[rng.choice([0, 0, 0, 1, 4]) :]:
                if not membership or rng.random() < 0.1:
                    membership = _generate_membership(rng)
                if rng.random() < 0.92:
                    row = make_member(
                        f"p{person_id}",
                        month_no,
                        **person_fields,
                        **membership,
                        remark=rng.choice(_EDGE_CASE_STRINGS),
                    )
                    if row["team"] in ("T1", "T2"):
                        row["team"] = (
                            row["team"] if month_no < 1 else f"Merged {month_no // 3}"
                        )
                    rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_membership(rng: random.Random) -> dict:
    roles = ", ".join(rng.choices(_ROLES, k=rng.choice([1, 1, 2, 3])))
    return {
        "area": rng.choice(_AREAS),
        "cluster_name": rng.choice(["C1", "C2", None]),
        "team": rng.choice(
            [None, "", "T1", "T1", "T2", *(f"T{n}" for n in range(3, 14))]
        ),
        "role_list": rng.choice([roles] * 9 + [None]),
        "start_text": rng.choice(_START_DATES),
        "end_text": rng.choice(_END_DATES),
    }


def _generate_exports(rng: random.Random, directory: list[dict]) -> list[dict]:
    export_sizes = {
        datetime(2024, 3, 31, 23, 59, 59, 999999): 60,
        datetime(2024, 3, 1): 40,
        datetime(2024, 12, 2): 30,
        datetime(2024, 12, 9): 30,
        datetime(2025, 2, 1): 80,
    }
    rows = [
        {**row, "fetched_at": fetched_at}
        for fetched_at, n in export_sizes.items()
        for row in rng.choices(directory, k=n)
    ]
    inactive_member = make_member(
        "gone", end_text="2020-02-02", fetched_at=datetime(2024, 1, 5)
    )
    return [*rows, inactive_member]


def _generate_vacancy(rng: random.Random) -> dict:
    deadline = rng.choice(_DEADLINES)
    return {
        "vacancy_id": rng.choice([None, 0, 0, *range(40)]),
        "job_title": rng.choice(["Utvikler"] * 9 + _EDGE_CASE_STRINGS),
        "deadline_text": deadline,
        "published_until_text": deadline,
        "n_total": rng.choice([None, 0, 3, 3, 8, 8, 40, 40, 400]),
        "n_women": rng.choice([None, 0, 1, 1, 1, 2, 23]),
    }


def _generate_sheets(rng: random.Random) -> list[tuple]:
    applicants_header = "n_women;extra;vacancy_id;job_title;deadline_text;n_total"
    hires_header = "vacancy_id;published_until_text;n_total;n_women"
    lines = [
        '1;;3;"Los;1.1.2022;9',
        '1;;3;"Los;1.1.2022;9',
        ";;;;;",
        "",
        "2;x;77; a ;;007",
    ]
    lines += [
        "1;;4;x;1.1.2022",
        "-1;;5;x;;2",
        "1;;6;x;;" + "9" * 19,
        "1;;٣;x;;2",
        "1;;8;x;;2\r",
    ]
    bodies = [
        ("applicants", make_sheet(applicants_header, *lines)),
        (
            "applicants",
            "\ufeff"
            + make_sheet(applicants_header, "5;;3;Ny;2.2.2022;6", "", line_end="\r\n"),
        ),
        ("applicants", make_sheet(applicants_header + ";n_total", "1;;9;x;;2;2")),
        ("applicants", make_sheet(hires_header, "1;1.1.2022;2;1")),
        (
            "hires",
            make_sheet(
                hires_header, "3;1.1.2022;2;1", "3;1.1.2022;2;1", ";;1;1", "Sum;;4;2"
            ),
        ),
        (
            "hires",
            make_sheet(hires_header + ";job_title;;", "77;;1;0;x;;", "0;;1;0;x;;"),
        ),
        ("hires", make_sheet(hires_header.upper(), "3;;1;1")),
        ("hires", make_sheet(hires_header, "3;;5;5").split("\n", 1)[1]),
        ("Hires", make_sheet(hires_header, "3;;1;1")),
        ("hires", ""),
        ("hires", None),
    ]
    return [
        (n, kind, datetime(2025, 1, rng.randint(1, 2)), body)
        for n, (kind, body) in enumerate(bodies)
    ]


def _generate_cube(rng: random.Random) -> str:
    codes_by_dimension = {
        "Yrke": ["251", "251 ", 'a"b'],
        "ContentsCode": ["Lonsstakere", "Stillinger"],
        "Tid": ["2020K1", "2023K1", "2024K1", "2024K2", "xK1"],
        "Alder": ["999D", "0-39", "40-54", "55+", "0-24"],
        "Kjonn": ["0", "1", "2"],
    }
    dimensions = {}
    for name in rng.sample(sorted(codes_by_dimension), 5):
        codes = rng.sample(
            codes_by_dimension[name],
            len(codes_by_dimension[name]) - rng.choice([0, 0, 1]),
        )
        dimensions[name] = rng.choice(
            [codes, {code: codes.index(code) for code in sorted(codes)}]
        )
    value_pool = [0, 8, 10, 10, 20, 23, 30, 40, 40.5, 1e3, None, "12", True, [1]]
    values = rng.choices(value_pool, k=math.prod(map(len, dimensions.values())))
    if rng.random() < 0.4:
        values = {
            str(n): values[n] for n in rng.sample(range(len(values)), len(values) // 2)
        }
    document = make_cube(values, **dimensions)
    document["dimension"]["Kjonn"]["category"]["label"] = {
        "0": "Begge kjønn",
        "2": "",
        "9": "x",
    }
    return json.dumps(document, ensure_ascii=rng.random() < 0.5)


def _generate_cubes(rng: random.Random) -> list[tuple]:
    valid_body = make_cube_json([1])
    invalid_bodies = [
        None,
        "",
        "[]",
        '{"error": "busy"}',
        valid_body[:-1],
        valid_body + " x",
        valid_body + "," + valid_body,
    ]
    invalid_bodies += [
        make_cube_json([1, 2]),
        make_cube_json(7),
        make_cube_json([1, 2], Kjonn=["1", "1"]),
    ]
    invalid_bodies += [
        make_cube_json([1], Region=["03"]),
        make_cube_json([], Tid=[]),
        valid_body.replace('"', "'"),
    ]
    bodies = (
        [_generate_cube(rng) for _ in range(8)]
        + invalid_bodies
        + [make_cube_json({}, Yrke=["7"])]
    )
    return [
        (n, datetime(2025, 1, rng.randint(1, 3)), body) for n, body in enumerate(bodies)
    ]


def _generate_admissions(rng: random.Random) -> list[tuple]:
    counts = [None, math.nan, 0.0, 1.0, 2.5, 8.0, 23.0, 40.0]
    years = [None, 999, 2004, 2020, 2023, 2024]
    rows = [
        (
            rng.choice([None, -7, 7]),
            rng.choice(years),
            rng.choice(counts),
            rng.choice(counts),
        )
        for _ in range(60)
    ]
    return [
        *rows,
        (1, 2025, 0.0, 0.0),
        (1, None, math.inf, 1.0),
        (1, None, 1.0, 2.0**63),
    ]


def _generate_company_files(rng: random.Random) -> list[tuple]:
    header = "company;n_total;n_women"
    lines = [
        '"a;""b""";"10";""',
        '"";;',
        ";;",
        'a"b;1;1',
        '"a;1;1',
        '"a" ;1;1',
        "a; 1;1",
    ]
    lines += ["a;1", ""]
    lines += [
        "a;1;1;",
        "Kvesto;8;1",
        "kvesto;0;0",
        "Blåfnugg;2;3",
        '"Skinnevik Drift";5;1',
    ]
    lines += ['"""";1;1', f"Big;{'9' * 18};{'9' * 17}", f'"{"x" * 20_000}";1000;1']
    valid_lines = [
        f"C{rng.randint(1, 25)};{rng.choice([9, 10, 40, 100])};{n % 9}"
        for n in range(60)
    ]
    bodies = [
        "\n".join([header, *lines]),
        "\ufeff" + "\r\n".join([header, *valid_lines[:30], ""]),
        "\n".join([header, *valid_lines[30:]]),
        "company,n_total,n_women\na,1,1",
        "",
        None,
    ]
    return [
        (n, datetime(2025, 1, rng.randint(1, 2)), body) for n, body in enumerate(bodies)
    ]


def write_edge_case_inputs(folder: Path, seed: int = 1) -> str:
    """Write the edge-case input tables and return their folder path."""
    rng = random.Random(seed)
    directory = _generate_directory(rng)
    name_lists = {
        "female": ["Eli\r", " Jo", "Kim", "", "ada "],
        "male": ["\tJo", "Jo"],
        "other": ["Ada"],
    }
    return write_inputs(
        folder,
        member_snapshots=[
            *directory,
            make_member("early", loaded_month=month(-5), start_text=None),
        ],
        member_exports=_generate_exports(rng, directory),
        name_dictionary=[
            *[("Ada", "female"), ("Ida", "female"), ("Bo", "male"), ("Eli", "male")],
            *[("Kim", "andy"), ("Noor", "mostly_female")],
        ],
        name_list_lines=[
            (name, n, line)
            for name, lines in name_lists.items()
            for n, line in enumerate(lines, 1)
        ],
        vacancy_applicants=[_generate_vacancy(rng) for _ in range(90)],
        vacancy_hires=[_generate_vacancy(rng) for _ in range(50)],
        recruitment_sheets=_generate_sheets(rng),
        labour_cubes=_generate_cubes(rng),
        study_admissions=_generate_admissions(rng),
        company_files=_generate_company_files(rng),
    )
