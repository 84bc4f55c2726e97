"""The schema registry: JSON that maps a table name to its ordered columns and their types."""

import json
from functools import cache
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from sharetrack.functions.dates import parse_iso_date
from sharetrack.sources.screening import ValidationResult, first_failure_reason

_TYPES = {
    "string": StringType(),
    "date": DateType(),
    "integer": LongType(),
    "float": DoubleType(),
    "boolean": BooleanType(),
    "timestamp": TimestampNTZType(),
    "bytes": BinaryType(),
    "dates": ArrayType(DateType()),
}


class SchemaRegistry:
    """Schemas by table name.

    A date column marked `"partition": true` partitions the table by month. Columns marked
    `"key": true` form the upsert key: appended rows replace existing rows with the same key.
    """

    def __init__(self, json_text: str):
        self._tables = json.loads(json_text)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def schema(self, table: str) -> StructType:
        """Return the registered schema. Raises KeyError for an unknown table."""
        fields = (
            StructField(c["name"], _TYPES[c["type"].lower()])
            for c in self._columns(table)
        )
        return StructType(list(fields))

    def month_column(self, table: str) -> str | None:
        """Return the column used to partition the table by month, if any."""
        return next(
            (c["name"] for c in self._columns(table) if c.get("partition")), None
        )

    def keys(self, table: str) -> list[str]:
        """Return the table's upsert key columns, if any."""
        return [c["name"] for c in self._columns(table) if c.get("key")]

    def _columns(self, table: str) -> list[dict]:
        if table not in self._tables:
            raise KeyError(f"No schema is registered for table {table!r}.")
        return self._tables[table]


@cache
def default_registry() -> SchemaRegistry:
    """Load the registry of the tables maintained by this library's jobs."""
    return SchemaRegistry(
        resources.files(__package__).joinpath("schemas.json").read_text("utf-8")
    )


def require_columns(df: DataFrame, schema: StructType) -> None:
    """Raise ValueError if `df` is missing any column of `schema`."""
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise ValueError(f"The rows lack the registered columns {missing}.")


def conform_to_schema(df: DataFrame, schema: StructType) -> ValidationResult:
    """Cast loosely typed rows to `schema` without rounding or truncating any value.

    NaN becomes null, and null is valid for every type. A row with a value that cannot be cast is
    rejected unchanged, with the first failing column named in its `reason`.
    """
    require_columns(df, schema)
    cast_columns, checks = [], {}
    for field in schema:
        value = F.col(field.name)
        source_type = df.schema[field.name].dataType
        if isinstance(source_type, (FloatType, DoubleType)):
            value = F.when(~F.isnan(value), value)
        cast_value = _cast_lossless(value, source_type, field.dataType)
        cast_columns.append(cast_value.alias(field.name))
        reason = f"{field.name} does not fit {field.dataType.simpleString()}"
        checks[reason] = value.isNull() | cast_value.isNotNull()
    failure_reason = first_failure_reason(checks)
    return ValidationResult(
        df.where(failure_reason.isNull()).select(cast_columns),
        df.where(failure_reason.isNotNull()).withColumn("reason", failure_reason),
    )


def _cast_lossless(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast `value` to `target_type`, returning null if the cast would change the value."""
    if isinstance(source_type, FractionalType) and target_type == LongType():
        in_range = (value >= -(2.0**63)) & (value < 2.0**63)
        return F.when(in_range & (value % 1 == 0), value.try_cast(target_type))
    if isinstance(source_type, FractionalType) and target_type == StringType():
        integer_text = F.when(
            value % 1 == 0, value.try_cast("decimal(38, 0)").cast(target_type)
        )
        text = F.coalesce(integer_text, value.cast(target_type))
        return F.when(text.rlike(r"\A-?[0-9.]+\z"), text)
    if source_type == StringType() and target_type == DateType():
        return parse_iso_date(value)
    return value.try_cast(target_type)
