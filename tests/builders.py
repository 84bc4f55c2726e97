"""Build small input tables. All names, addresses and documents in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sharetrack.sources.inputs import INPUT_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

NAME_DICTIONARY = [("Ada", "female"), ("Bo", "male"), ("Kim", "andy")]


def month(number: int) -> date:
    """Return the first day of the given month, where 1 is January 2024."""
    year_offset, month_index = divmod(number - 1, 12)
    return date(2024 + year_offset, month_index + 1, 1)


def make_member(person: str, month_no: int = 1, **fields) -> dict:
    """Build a directory row for a current member, with `fields` overriding the defaults."""
    return {
        "ident": person.upper(),
        "email": f"{person}@org.example",
        "area": "North",
        "team": "Owls",
        "given_names": "Ada",
        "surname": "Berg",
        "member_type": "internal",
        "role_list": "Utvikler",
        "start_text": "2020-01-01",
        "loaded_month": month(month_no),
        **fields,
    }


def make_sheet(header: str, *lines: str, line_end: str = "\n") -> str:
    """Build the text body of a recruitment sheet."""
    return line_end.join([*["preamble;1;2;3"] * 7, header, *lines])


def make_cube(values, **codes: Sequence[str] | Mapping[str, int]) -> dict:
    """Build a JSON-stat2 document. Unspecified dimensions come first, with a default code each."""
    defaults = {
        "Yrke": ["251"],
        "ContentsCode": ["Lonsstakere"],
        "Tid": ["2024K1"],
        "Alder": ["999D"],
        "Kjonn": ["0"],
    }
    dimensions = {
        **{name: index for name, index in defaults.items() if name not in codes},
        **codes,
    }
    return {
        "id": list(dimensions),
        "size": [len(index) for index in dimensions.values()],
        "dimension": {
            name: {"category": {"index": index}} for name, index in dimensions.items()
        },
        "value": values,
    }


def make_cube_json(values, **codes) -> str:
    """Serialize the result of `make_cube` as a JSON response body."""
    return json.dumps(make_cube(values, **codes))


def write_table(path: Path, table: str, rows: Iterable[Mapping | Sequence]) -> None:
    """Write rows (dicts, or tuples in column order) to Parquet using an input table's schema."""
    fields = (field.split() for field in INPUT_SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_inputs(input_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all input tables. Omitted ones are empty, except a small default `name_dictionary`."""
    tables = {"name_dictionary": NAME_DICTIONARY, **tables}
    for table in INPUT_SCHEMAS:
        write_table(input_dir / f"{table}.parquet", table, tables.get(table, ()))
    return str(input_dir)
