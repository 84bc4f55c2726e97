"""Flatten JSON-stat2 documents of any size into one row per cell.

A document lists its dimensions in `id`, their lengths in `size` and their codes under `dimension`.
Cells are stored in `value` in row-major order (the last dimension varies fastest). `value` is
either dense (an array of all cells) or sparse (an object mapping cell number to value). If an
object has duplicate keys, the last value is used.

Each document is first split into the raw JSON of those four fields. Its structure is then parsed
and validated. Valid documents that match the selection are split into blocks of cells, which are
repartitioned and exploded in parallel.
"""

import re
from collections.abc import Collection, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrack.session import checkpoint, get_shuffle_partitions
from sharetrack.sources.screening import (
    ValidationResult,
    compute_once,
    first_failure_reason,
)

# A sparse document can declare far more cells than it lists, so cells are generated in blocks.
CELLS_PER_BLOCK = 1 << 20

# Accept only standard JSON, with no limit on string or number length.
_JSON_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxStringLen', '{2**31 - 1}', 'maxNumLen', '{2**31 - 1}',
    'columnNameOfCorruptRecord', 'fault')"""

_DOCUMENT_SCHEMA = "struct<id: string, size: string, dimension: string, value: string, checksum: string>"

_PLAIN_CODE_PATTERN = re.compile(r"[A-Za-z0-9_+-]+")


def flatten_cubes(
    documents: DataFrame,
    dimensions: Mapping[str, str],
    selection: Mapping[str, Collection[str]] | None = None,
    labelled: Collection[str] = (),
    parse_now: bool = False,
) -> ValidationResult:
    """Flatten the documents in the `body` column into cells, passing other columns through.

    `dimensions` maps an output name to each required dimension id. Each cell has `cell_no`,
    `cell_value`, a `<name>_code` per dimension, and a `<name>_label` for those in `labelled`.
    `selection` lists the codes to keep per name. A document with none of them is not exploded, and
    is not parsed if a text search already rules it out. Set `parse_now` when using both the cells
    and the rejected documents, so that the input is parsed only once.
    """
    selection = {name: list(codes) for name, codes in (selection or {}).items()}
    passthrough_cols = [name for name in documents.columns if name != "body"]
    cubes = _parse_structure(documents, dimensions).withColumn(
        "reason", _rejection_reason(dimensions)
    )
    cube_filters = [
        F.arrays_overlap(f"{name}_codes", F.lit(codes))
        for name, codes in selection.items()
    ]
    if parse_now:
        cubes = checkpoint(
            cubes.withColumn("body", F.when(F.isnotnull("reason"), F.col("body")))
        )
    else:
        cube_filters += map(_may_contain_codes, selection.values())
    valid_cubes = cubes.where(
        reduce(and_, cube_filters, F.expr("reason IS NULL AND n_cells > 0"))
    )

    blocks = _split_into_blocks(_parse_axes(valid_cubes, dimensions, labelled))
    repartitioned = blocks.repartition(
        get_shuffle_partitions(documents.sparkSession), *passthrough_cols, "first"
    )
    cells = _explode_cells(repartitioned).selectExpr(
        *passthrough_cols,
        "cell_no",
        *(f"{name}_codes[{_place(name)}] AS {name}_code" for name in dimensions),
        *(f"{name}_labels[{_place(name)}] AS {name}_label" for name in labelled),
        "cell_value",
    )
    cell_filters = (
        F.col(f"{name}_code").isin(codes) for name, codes in selection.items()
    )
    return ValidationResult(
        cells.where(reduce(and_, cell_filters, F.lit(True))),
        cubes.where("reason IS NOT NULL").select(*documents.columns, "reason"),
    )


def _may_contain_codes(codes: Collection[str]) -> Column:
    """Build a prefilter that is false only if the body cannot contain any of the codes.

    Spark evaluates it before parsing. Unicode escapes are the only other way to write a plain code
    in JSON, so bodies with such escapes also pass.
    """
    if not all(map(_PLAIN_CODE_PATTERN.fullmatch, codes)):
        return F.lit(True)
    body = F.col("body")
    return reduce(or_, [*map(body.contains, codes), body.rlike(r"\\u00[2-7]")])


def _parse_structure(documents: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    """Add each document's `ids`, `sizes`, `n_cells`, `axes`, codes and values."""
    # A field read as a string loses its quotes, so prefix strings that look like arrays or objects.
    body = r"""regexp_replace(body, r'"(?:value|index)"\s*+:\s*+"(?=[\[{])', '$0?')"""
    # The parser ignores anything after the first value. Wrap the body in an array, followed by its
    # checksum, to detect trailing content.
    checksum = "string(crc32(binary(body)))"
    wrapped = (
        f"""concat('{{"items": [', {body}, ', {{"checksum": ', {checksum}, '}}]}}')"""
    )
    parsed = _parse_json_sql(wrapped, f"items array<{_DOCUMENT_SCHEMA}>, fault string")

    fields = {
        name: f"get(parsed.items, 0).{name}"
        for name in ("id", "size", "dimension", "value")
    }
    axis_schema = "struct<category: struct<index: string, label: string>>"
    axes_schema = ", ".join(
        f"`{dimension}` {axis_schema}" for dimension in dimensions.values()
    )
    structure_cols = {
        "is_json": f"parsed.fault IS NULL AND get(parsed.items, 1).checksum = {checksum}",
        "ids": _parse_json_sql(fields["id"], "array<string>"),
        "sizes": _parse_numbers_sql(fields["size"]),
        "axes": _parse_json_sql(fields["dimension"], axes_schema),
        "dense": _parse_numbers_sql(fields["value"]),
        "sparse_text": f"if(startswith({fields['value']}, '{{'), {fields['value']}, NULL)",
    }
    code_cols = {
        f"{name}_codes": _codes(dimension) for name, dimension in dimensions.items()
    }
    cubes = _add_columns(
        _add_columns(documents, {"parsed": parsed}), structure_cols
    ).drop("parsed")
    return _add_columns(cubes, {**code_cols, "n_cells": _product_sql("sizes")})


def _rejection_reason(dimensions: Mapping[str, str]) -> Column:
    """Return the reason a document fails validation, or null if it is a valid cube."""
    codes_match_size = [f"array_size(sizes) = {len(dimensions)}"] + [
        f"""array_size({name}_codes) = get(sizes, int(array_position(ids, '{dimension}')) - 1)
        AND {name}_codes = array_distinct(array_compact({name}_codes))"""
        for name, dimension in dimensions.items()
    ]
    return first_failure_reason(
        {
            "no body": F.isnotnull("body"),
            "not well-formed JSON": F.col("is_json"),
            "wrong dimensions": F.sort_array("ids")
            == F.lit(sorted(dimensions.values())),
            "codes do not match size": F.expr(" AND ".join(codes_match_size)),
            "values do not match size": F.expr(
                "sparse_text IS NOT NULL OR array_size(dense) = n_cells"
            ),
        }
    )


def _parse_axes(
    cubes: DataFrame, dimensions: Mapping[str, str], labelled: Collection[str]
) -> DataFrame:
    """Add the `sparse` cells, each dimension's stride, and the requested labels."""
    columns = {"sparse": _sparse_cells_sql()}
    for name, dimension in dimensions.items():
        trailing_sizes = f"slice(sizes, int(array_position(ids, '{dimension}')) + 1, {len(dimensions)})"
        columns[f"{name}_stride"] = _product_sql(trailing_sizes)
    for name in labelled:
        columns[f"{name}_labels"] = _labels(dimensions[name], f"{name}_codes")
    return _add_columns(cubes, columns)


def _split_into_blocks(cubes: DataFrame) -> DataFrame:
    """Return one row per block of `width` cells starting at `first`, with that block's values."""
    in_block = "cell -> cell.cell_no >= first AND cell.cell_no < first + width"
    return (
        cubes.withColumn(
            "first", F.expr(f"explode(sequence(0L, n_cells - 1, {CELLS_PER_BLOCK}L))")
        )
        .withColumn("width", F.expr(f"int(least({CELLS_PER_BLOCK}, n_cells - first))"))
        .withColumns(
            {
                "listed": F.expr(f"filter(sparse, {in_block})"),
                "dense": F.expr("slice(dense, int(first) + 1, width)"),
            }
        )
    )


def _explode_cells(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per cell, with `cell_no` and `cell_value`."""

    def null_padding_sql(prev_cell: str, end: str) -> str:
        return f"array_repeat(double(NULL), int({end} - coalesce({prev_cell}.cell_no + 1, first)))"

    # Densify a sparse block: fill the gap before each listed cell with nulls, then pad the end.
    densified = f"""concat(
        flatten(transform(listed, (cell, i) ->
            array_append({null_padding_sql("get(listed, i - 1)", "cell.cell_no")}, cell.number))),
        {null_padding_sql("try_element_at(listed, -1)", "first + width")})"""
    values = F.posexplode_outer(F.expr(f"coalesce(dense, {densified})")).alias(
        "offset", "cell_value"
    )
    return blocks.select("*", values).withColumn("cell_no", F.expr("first + offset"))


def _add_columns(cubes: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return compute_once(cubes, **{name: F.expr(sql) for name, sql in columns.items()})


def _parse_json_sql(text: str, schema: str) -> str:
    """Build SQL that parses JSON with the given schema, returning null on a schema mismatch."""
    return f"from_json({text}, '{schema}', {_JSON_OPTIONS})"


def _marked(text: str) -> str:
    """Build SQL that appends '#' to each JSON string, so that "12" cannot be cast to a number."""
    return rf"""regexp_replace({text}, r'("(?:[^"\\]++|\\.)*+)"', '$1#"')"""


def _parse_numbers_sql(text: str) -> str:
    """Build SQL that parses a JSON array as doubles, casting per element only if it has non-numbers."""
    return f"""if(startswith({text}, '['), coalesce(
        if(contains({text}, '"'), NULL, {_parse_json_sql(text, "array<double>")}),
        try_cast({_parse_json_sql(_marked(text), "array<string>")} AS array<double>)), NULL)"""


def _sorted_entries_sql(text: str) -> str:
    """Build SQL for a JSON object's entries sorted by key, keeping the last value for each key."""
    entries = f"map_entries({_parse_json_sql(text, 'map<string, string>')})"
    sorted_entries = (
        f"sort_array(transform({entries}, (e, i) -> struct(e.key, i, e.value)))"
    )
    is_last = "(e, i) -> NOT e.key <=> get(ordered, i + 1).key"
    return (
        f"transform(array({sorted_entries}), ordered -> filter(ordered, {is_last}))[0]"
    )


def _codes(dimension: str) -> str:
    """Build SQL for a dimension's ordered codes, from an array or a code-to-position object."""
    index = f"axes.`{dimension}`.category.index"
    with_position = "e -> struct(try_cast(e.value AS double) AS place, e.key)"
    indexed_codes = f"transform({_sorted_entries_sql(index)}, {with_position})"
    sorted_codes = (
        f"transform(sort_array({indexed_codes}), e -> if(e.place IS NULL, NULL, e.key))"
    )
    return f"""CASE left({index}, 1)
        WHEN '[' THEN {_parse_json_sql(index, "array<string>")} WHEN '{{' THEN {sorted_codes} END"""


def _labels(dimension: str, codes: str) -> str:
    """Build SQL that looks up each code's label, falling back to the code itself.

    Labels and codes are sorted together, so each label directly precedes its code.
    """
    entries = f"map_entries({_parse_json_sql(f'axes.`{dimension}`.category.label', 'map<string, string>')})"
    label_entries = (
        f"transform({entries}, (e, i) -> struct(e.key, false AS is_code, i, e.value))"
    )
    code_entries = (
        f"transform({codes}, (key, i) -> struct(key, true AS is_code, i, key AS value))"
    )
    merged = f"sort_array(concat(coalesce({label_entries}, array()), {code_entries}))"
    label = "coalesce(if(get(sorted, at - 1).key = e.key, get(sorted, at - 1).value, NULL), e.key)"
    resolved = f"transform(sorted, (e, at) -> if(e.is_code, struct(e.i, {label} AS label), NULL))"
    return f"transform(array({merged}), sorted -> sort_array(array_compact({resolved})).label)[0]"


def _sparse_cells_sql() -> str:
    """Build SQL that parses a sparse `value` into sorted cells, dropping invalid cell numbers."""
    is_cell_key = r"e -> e.key RLIKE r'\A(0|[1-9][0-9]{0,17})#\z'"
    cell = "struct(bigint(replace(e.key, '#')) AS cell_no, try_cast(e.value AS double) AS number)"
    entries = _sorted_entries_sql(_marked("sparse_text"))
    return f"sort_array(transform(filter({entries}, {is_cell_key}), e -> {cell}))"


def _place(name: str) -> str:
    """Build SQL for a cell's index along a dimension."""
    return f"int(cell_no div {name}_stride % size({name}_codes))"


def _product_sql(sizes: str) -> str:
    return f"try_cast(aggregate({sizes}, 1D, (product, n) -> product * n) AS bigint)"
