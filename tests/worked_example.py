"""Test data for a fictional organisation, small enough to verify every report by hand.

Snapshots for January, February and April 2024 are loaded, and an export for May is pending.

* North, team Owls: six women with role 'Utvikler' and four men with role 'Senior Utvikler'.
* South, team Larks: four men and Kim, who has no gender label. All have role 'Los'.
* Ida, an external 'Utvikler' matched only by the female name list, is in Owls in February only.
* In April, Larks is renamed to Swifts, one man and Kim swap teams, and two women change role to
  'Tech lead'. One of these women also has a membership in Swifts, in area East.
* One row has an unparseable start date, and one member first appears after their end date.
"""

from datetime import datetime

from tests.builders import make_cube_json, make_member, month, make_sheet

JAN, FEB, MAR, APR, MAY, JUN = map(month, range(1, 7))
FETCHED_AT = datetime(2024, 5, 2)

_HIRES_SHEET = make_sheet(
    "n_women;n_total;published_until_text;vacancy_id", "1;2;x;1", "1"
)


def _make_staff_rows(month_num: int) -> list[dict]:
    is_april = month_num == 4
    south_fields = {"area": "South", "team": "Swifts" if is_april else "Larks"}
    senior_fields = {"given_names": "Bo", "role_list": "Senior Utvikler"}
    lead_role = "Tech lead" if is_april else "Utvikler"
    return [
        *(
            make_member(
                f"w{i}", month_num, role_list=lead_role if i < 2 else "Utvikler"
            )
            for i in range(6)
        ),
        *(make_member(f"m{i}", month_num, **senior_fields) for i in range(3)),
        make_member(
            "m3", month_num, **senior_fields, **(south_fields if is_april else {})
        ),
        *(
            make_member(
                f"b{i}", month_num, given_names="Bo", role_list="Los", **south_fields
            )
            for i in range(4)
        ),
        make_member(
            "k",
            month_num,
            given_names="Kim",
            role_list="Los",
            **({} if is_april else south_fields),
        ),
    ]


ORGANISATION_TABLES = {
    "member_snapshots": [
        *_make_staff_rows(1),
        *_make_staff_rows(2),
        *_make_staff_rows(4),
        make_member(
            "ida", 2, given_names="Ida", member_type="external", start_text="2024-01-10"
        ),
        make_member("w0", 4, area="East", team="Swifts", role_list="Los"),
        make_member("odd", 1, email="W0@org.example", team=None, start_text="soon"),
        make_member(
            "late",
            4,
            area="South",
            team=None,
            start_text="2024-1-20",
            end_text="2024-02-15",
        ),
    ],
    "member_exports": [
        make_member(person_id, fetched_at=FETCHED_AT) for person_id in ("w2", "w3")
    ],
    "name_dictionary": [
        ("Ada", "female"),
        ("Bo", "male"),
        ("Kim", "andy"),
        ("Tim", "male"),
    ],
    "name_list_lines": [("female", 1, "Ida "), ("female", 2, "Bo"), ("male", 1, "Bo")],
    "vacancy_applicants": [
        (1, "Los", "5.1.2024", 8, 2),
        (1, "Los", "05.01.2024", 10, 4),
        (2, "", None, None, 1),
        (2, "Jurist", "1.1.2023", 5, 1),
        (None, "Los", "1.2.2022", 3, 1),
    ],
    "vacancy_hires": [
        (1, "1.3.2024", 2, 1),
        (1, "", 1, 1),
        (None, "1.2.2022", 4, 0),
        (9, "1.1.2024", 1, 2),
    ],
    "recruitment_sheets": [(7, "hires", FETCHED_AT, _HIRES_SHEET)],
    "labour_cubes": [
        (1, FETCHED_AT, make_cube_json([100, 70, 20], Kjonn=["0", "1", "2"])),
        (
            2,
            FETCHED_AT,
            make_cube_json([100, 25, 40, 30], Yrke=["251", "311"], Kjonn=["0", "2"]),
        ),
    ],
    "study_admissions": [(1, 2024, 1.0, 3.0), (2, 2024, 2.0, 5.0), (1, 2023, 1.0, 3.0)],
    "company_files": [
        (
            1,
            FETCHED_AT,
            'company;n_total;n_women\nA;10;1\n"B;C";20;6\nA;40;8\nKvesto;5;0\nbad;x;1',
        )
    ],
}

# Six monthly snapshots of developers. North has one more woman each month, South always has two
# women, and West has a single male member.
THREE_AREA_TABLES = {
    "member_snapshots": [
        make_member(
            f"{area}{i}",
            month_num,
            area=area,
            given_names="Ada" if i < n_women else "Bo",
        )
        for month_num in range(1, 7)
        for area, headcount, n_women in [
            ("North", 10, month_num),
            ("South", 10, 2),
            ("West", 1, 0),
        ]
        for i in range(headcount)
    ]
}
