"""Match texts against many patterns without a cross join.

A short list of patterns is inlined as literals in one projection, each compiled once per task. For
a long list, each alternative of a pattern gets an anchor: a short n-gram that all its matches
contain. Texts are split into n-grams of the same lengths and joined to the anchors, and only those
candidate pairs are evaluated. Both strategies are exact. Only a pattern with no required literal,
such as `.*` or `[a-z]+`, has to be evaluated against every text.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrack.functions import ColumnOrName
from sharetrack.operators.composition import tag_rows
from sharetrack.operators.joins import lookup_join
from sharetrack.session import checkpoint

# Maximum number of patterns to inline as literals.
FEW_PATTERNS_THRESHOLD = 100

_ANCHOR_LENGTHS = "array(0, 1, 2, 3, 4, 6, 8, 12, 16)"

# Placeholder for the variable parts of a pattern between its required literals.
_GAP_MARKER = "\n"

# An unescaped opening brace that starts neither a quantifier nor a named class.
_LITERAL_BRACE = r"(?<!\\)(?<!\\[pPxN])\{(?![0-9]+(?:,[0-9]*)?\})"

# A POSIX class such as [:upper:] inside a character class. `%s` takes the negation prefix.
_POSIX_CLASS = (
    r"\[:%s(alnum|alpha|blank|cntrl|digit|graph|lower|print|punct|space|upper|word|xdigit):\]"
    r"(?=(?:\[:\^?[a-z]+:\]|\\.|[^\[\]\\])*+\])"
)

# An escape sequence, matched greedily, or a character class with no nested class.
_ESCAPE_OR_CLASS = (
    r"(?s)\\(?:[pPxNb]\{[^}]*\}|k<[^>]*>|[pPc].|[xu0-9][0-9a-fA-F]*+|.)"
    r"|\[\^?+\]?+(?:\\.|[^\[\]\\])*+\]"
)

# Quoting, and flags that change how literals match beyond ASCII case folding.
_UNSUPPORTED_SYNTAX = r"\\[Qc]|\(\?[a-zA-Z-]*[xuU]"


def _to_java_regex(pattern: ColumnOrName) -> Column:
    """Translate a Perl-style regex to Java syntax.

    Escapes literal braces, makes LF the only line terminator and converts POSIX classes.
    """
    translated = F.regexp_replace(pattern, _LITERAL_BRACE, r"\\{")
    for negation, escape in (("", "p"), (r"\^", "P")):
        translated = F.regexp_replace(
            translated, _POSIX_CLASS % negation, rf"\\{escape}{{Is$1}}"
        )
    return F.concat(F.lit("(?d)"), translated)


def is_valid_pattern(pattern: ColumnOrName) -> Column:
    """Check whether `pattern` compiles as a regex. `rlike` would fail the job on an invalid one."""
    method = F.lit("java.util.regex.Pattern"), F.lit("compile")
    return F.try_reflect(*method, _to_java_regex(pattern)).isNotNull()


def find_patterns(
    texts: DataFrame, patterns: DataFrame, max_inline: int = FEW_PATTERNS_THRESHOLD
) -> DataFrame:
    """Pair each text with every regex found in it. Invalid regexes match nothing.

    Each input has one column of distinct non-null strings; the result has both columns.
    """

    def is_match(text: Column, regex: Column) -> Column:
        # Unlike `rlike`, `regexp_count` recompiles a non-literal pattern only when it changes.
        return F.regexp_count(text, _to_java_regex(regex)) > 0

    pattern = F.col(patterns.columns[0])
    valid_patterns = patterns.where(is_valid_pattern(pattern))
    return _search(
        texts, valid_patterns, is_match, extract_required_literals(pattern), max_inline
    )


def find_substrings(
    texts: DataFrame, substrings: DataFrame, max_inline: int = FEW_PATTERNS_THRESHOLD
) -> DataFrame:
    """Like `find_patterns`, but match literal substrings."""
    return _search(
        texts, substrings, F.contains, F.array(substrings.columns[0]), max_inline
    )


def extract_required_literals(pattern: Column) -> Column:
    """Split a valid pattern into alternatives, each as required literals separated by gap markers.

    Any match contains all the literals of at least one alternative. Flattening a group preserves
    this: anything that matches `a(b|c)d` contains a and b, or c and d.
    """

    def flatten_inner_groups(acc: Column, _: Column) -> Column:
        optional_group = r"\((?:\?(?!:)[^()]*+\)|[^()]*+\)(?=[?*{]))"
        return F.regexp_replace(
            F.regexp_replace(acc, optional_group, _GAP_MARKER),
            r"\((?:\?:|(?!\?))([^()]*+)\)(?![?*{])",
            f"{_GAP_MARKER}$1{_GAP_MARKER}",
        )

    masked = F.regexp_replace(pattern, _ESCAPE_OR_CLASS, _GAP_MARKER)
    n_groups = F.regexp_count(pattern, F.lit(r"\("))
    flattened = F.aggregate(
        F.array_repeat(F.lit(0), n_groups), masked, flatten_inner_groups
    )
    literals = F.regexp_replace(
        flattened, r"[^|]?(?:[?*]|\{[0-9,]*+\}?)|[.^$+]", _GAP_MARKER
    )
    is_unsupported = pattern.rlike(_UNSUPPORTED_SYNTAX) | flattened.rlike(r"[\[()]")
    return F.split(F.when(is_unsupported, "").otherwise(literals), r"\|")


def _search(
    texts: DataFrame,
    patterns: DataFrame,
    is_match: Callable[[Column, Column], Column],
    alternatives: Column,
    max_inline: int,
) -> DataFrame:
    text = F.col(texts.columns[0])
    pattern_col = patterns.columns[0]
    collected = [row[0] for row in patterns.take(max_inline + 1)]
    if 0 < len(collected) <= max_inline:
        return tag_rows(
            texts, pattern_col, {p: is_match(text, F.lit(p)) for p in collected}
        )
    candidates = candidate_pairs(texts, patterns, alternatives).sortWithinPartitions(
        pattern_col
    )
    return checkpoint(candidates).where(is_match(text, F.col(pattern_col)))


def _pieces(text_col: str) -> Column:
    """Explode text into distinct ASCII-lowercased n-grams of size `_length` without gap markers."""
    lowercased = F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    ngram_regex = F.format_string(f"(?=([^{_GAP_MARKER}]{{%d}}))", "_length")
    return F.explode(F.array_distinct(F.regexp_extract_all(lowercased, ngram_regex, 1)))


def candidate_pairs(
    texts: DataFrame, patterns: DataFrame, alternatives: Column
) -> DataFrame:
    """Return the text and pattern pairs where the text contains the anchor of any alternative.

    The anchor is the n-gram found in the fewest texts, so similar patterns such as 'Consultant 1'
    to 'Consultant 9999' do not create a skewed join key.
    """
    (text_col,), (pattern_col,) = texts.columns, patterns.columns
    anchor_length = F.expr(
        f"array_max(filter({_ANCHOR_LENGTHS}, n -> n <= length(_required)))"
    )
    pattern_ngrams = checkpoint(
        patterns.withColumn("_alternative", F.explode(alternatives))
        .withColumn("_required", F.explode(F.split("_alternative", _GAP_MARKER)))
        .withColumn("_length", anchor_length)
        .select(pattern_col, "_alternative", _pieces("_required").alias("_anchor"))
    )
    text_ngrams = texts.withColumn(
        "_length", F.explode(F.expr(_ANCHOR_LENGTHS))
    ).select(text_col, _pieces(text_col).alias("_anchor"))
    candidate_anchors = pattern_ngrams.select("_anchor").distinct()
    matched_ngrams = checkpoint(
        lookup_join(text_ngrams, candidate_anchors, ["_anchor"], "left_semi")
    )
    anchors = checkpoint(
        lookup_join(
            pattern_ngrams,
            matched_ngrams.groupBy("_anchor").count(),
            ["_anchor"],
            "left",
        )
        .groupBy(pattern_col, "_alternative")
        .agg(F.min_by("_anchor", F.struct("count", "_anchor")).alias("_anchor"))
    )
    return (
        lookup_join(matched_ngrams, anchors, ["_anchor"])
        .select(text_col, pattern_col)
        .distinct()
    )
