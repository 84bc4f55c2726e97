"""Column expressions for text spans: structs with `start` and exclusive `end`, in code points.

They use only built-in functions and scale almost linearly with the number of spans in a text.
"""

import codecs
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in log n passes, doubling the stride on each pass.

    Appending to an array in `aggregate` would copy that array for every value.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(items), F.lit(1)))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), items, scan_step)

    return let(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a Java regex as spans with a `value` field.

    The pattern must not match the empty string.
    """

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            matches, prefix_scan(lengths, lambda a, b: a + b), build_span
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def preceding_max_ends(spans: Column) -> Column:
    """Return the running maximum `end` before each sorted span, followed by the overall maximum."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), -1)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        def precedes_gap(end: Column, i: Column) -> Column:
            return F.coalesce(F.get(sorted_spans, i)["start"] > end, F.lit(True))

        starts = F.filter(sorted_spans["start"], lambda start, i: start > max_ends[i])
        ends = F.slice(F.filter(max_ends, precedes_gap), 2, F.size(starts))
        return F.zip_with(
            starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
        )

    return let(
        F.sort_array(spans), lambda s: let(preceding_max_ends(s), lambda e: merge(s, e))
    )


def encode_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 so that `between` can slice it by offset without scanning it."""
    return F.encode(F.make_valid_utf8(text), "UTF-32")


def between(encoded_text: Column, start: Column, end: Column) -> Column:
    """Return the substring [`start`, `end`) of `encode_fixed_width` output; empty if `end <= start`."""
    byte_slice = F.substr(
        encoded_text, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
    )
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each of the sorted `spans` in `text`, skipping spans fully covered by earlier ones.

    `text` and `spans` should be plain columns, since they are evaluated once per span.
    """

    def rebuild_text(encoded_text: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            gap = between(
                encoded_text, F.greatest(max_ends[i], F.lit(0)), span["start"]
            )
            return F.when(span["end"] > max_ends[i], F.concat(gap, replacement(span)))

        suffix = between(encoded_text, F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    rebuilt = let(
        encode_fixed_width(text),
        lambda s: let(preceding_max_ends(spans), lambda e: rebuild_text(s, e)),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)
