"""Find emails, IP addresses, card numbers and phone numbers, with built-in functions only."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from sharetrack.llm.spans import let, find_match_spans


class _IdentifierType(NamedTuple):
    pattern: str
    # A cheap test that a text must pass to hold a match.
    may_hold: Callable[[Column], Column]
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ip(value: Column) -> Column:
    parts = F.split(value, r"\.")
    return F.forall(
        parts, lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))
    )


def _is_valid_card_number(value: Column) -> Column:
    def weighed(character: Column, place: Column) -> Column:
        doubled = character.cast("int") * (1 + place % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    def passes_luhn(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), weighed)
        total = F.aggregate(terms, F.lit(0), lambda a, b: a + b)
        return F.length(digits).between(12, 19) & (total % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


# The possessive quantifiers and look-behinds change no match. They keep a long run of letters or
# digits from being read again from each of its characters, and from overflowing the stack.
IDENTIFIER_TYPES = {
    "email": _IdentifierType(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: text.contains("@"),
        lambda value: F.lit(True),
    ),
    "ip": _IdentifierType(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda text: text.rlike(r"[0-9]\.[0-9]"),
        _is_valid_ip,
    ),
    "card": _IdentifierType(
        r"[0-9](?:[ -]?[0-9])++",
        lambda text: text.rlike("[0-9]"),
        _is_valid_card_number,
    ),
    "phone": _IdentifierType(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: text.contains("+"),
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}


def find_identifier_spans(text: Column) -> Column:
    """The identifiers in a non-null text, as spans with `kind` and `value`, by start and then kind.

    Each kind is matched on its own, leftmost and without overlap, so spans of different kinds may
    overlap. A match that fails its kind's test is dropped, and no part of it is tried again.
    """

    def of_kind(order: int, name: str, kind: _IdentifierType) -> Column:
        def labelled(span: Column) -> Column:
            return F.struct(
                span["start"].alias("start"),
                F.lit(order).alias("order"),
                span["end"].alias("end"),
                F.lit(name).alias("kind"),
                span["value"].alias("value"),
            )

        valid = F.filter(
            find_match_spans(text, kind.pattern),
            lambda span: kind.is_valid(span["value"]),
        )
        return F.when(kind.may_hold(text), F.transform(valid, labelled)).otherwise(
            F.array()
        )

    found = [
        of_kind(order, name, kind)
        for order, (name, kind) in enumerate(IDENTIFIER_TYPES.items())
    ]
    return F.sort_array(F.concat(*found))
