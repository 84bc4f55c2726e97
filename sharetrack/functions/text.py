"""Column expressions for names, emails and role lists. String matching is exact unless noted."""

import string
from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sharetrack.functions import ColumnOrName, as_column

ROLE_SEPARATOR = ", "


def has_text(text: ColumnOrName) -> Column:
    """Check that the string is neither null nor empty. Never returns null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def first_name(given_names: ColumnOrName) -> Column:
    """Return the substring before the first space or hyphen, which may be empty."""
    return F.substring_index(F.substring_index(given_names, " ", 1), "-", 1)


def normalise_email(email: ColumnOrName) -> Column:
    """Trim spaces and lowercase ASCII letters in an email; null if the result is empty."""
    return empty_to_null(
        F.translate(F.trim(email), string.ascii_uppercase, string.ascii_lowercase)
    )


def split_roles(role_list: ColumnOrName) -> Column:
    """Split a role list into distinct entries, without trimming or dropping empty strings."""
    return F.array_distinct(F.split(role_list, ROLE_SEPARATOR))


def non_empty_roles(role_list: ColumnOrName) -> Column:
    """Split a role list into distinct non-empty entries. Null input returns an empty array."""
    return F.array_remove(split_roles(F.coalesce(role_list, F.lit(""))), "")


def has_role(role_list: ColumnOrName, role: str) -> Column:
    """Check whether `role` exactly matches an entry in the list; null for a null list."""
    return F.array_contains(F.split(role_list, ROLE_SEPARATOR), role)


def is_lead(role_list: ColumnOrName) -> Column:
    """Check whether the list contains the word 'lead', ignoring ASCII case; false for null."""
    is_match = as_column(role_list).rlike("(?i)(?<![a-z])lead(?![a-z])")
    return F.coalesce(is_match, F.lit(False))


def null_safe_not_in(value: ColumnOrName, excluded: Collection[str]) -> Column:
    """Build a NOT IN predicate that is also true for null values."""
    value = as_column(value)
    return value.isNull() | ~value.isin(list(excluded))


def last_matching_rule(
    value: ColumnOrName, rules: Sequence[tuple[str, Collection[str]]], default: str
) -> Column:
    """Return the outcome of the last matching `(outcome, values)` rule, or else `default`."""
    value = as_column(value)
    outcomes = [
        F.when(value.isin(list(values)), outcome) for outcome, values in reversed(rules)
    ]
    return F.coalesce(*outcomes, F.lit(default))
