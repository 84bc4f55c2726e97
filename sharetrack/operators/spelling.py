"""Fuzzy join keys for strings within Levenshtein distance 1."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys for longer strings are hashed, so their total size stays linear in the string length.
_LONGEST_PLAIN_TEXT = 32


def one_edit_keys(text_col: str) -> Column:
    """Build an array of join keys. Two strings share a key if and only if they are within one edit.

    Each key is the string with a wildcard, either replacing a character or inserted between two.
    A shared key guarantees a match, so one side of a join can first be reduced to its best row per
    key, and pairs of similar strings are never materialised.
    """
    text = f"`{text_col}`"
    prefix = f"left({text}, int(i div 2))"
    suffix = f"substr({text}, int((i + 1) div 2) + 1)"
    raw_key = f"concat(string(i div 2), ':', {prefix}, {suffix})"
    key = (
        f"if(length({text}) - i % 2 > {_LONGEST_PLAIN_TEXT}, md5({raw_key}), {raw_key})"
    )
    return F.expr(f"transform(sequence(0, 2 * length({text})), i -> {key})")
