"""Match URLs against a list of allow and block rules, which may have many millions of entries."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrack.llm.rows import text_or_empty, row_as_struct, with_results
from sharetrack.llm.spans import ascii_lower
from sharetrack.operators.joins import lookup_join
from sharetrack.session import checkpoint_to_parquet

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# A URL's longest host suffix and path prefix that any rule could match.
_RULE_JOIN_KEYS = ("host_end", "path_start")


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the `host`, `path`, best matching `rule` and `verdict` for each `url`.

    `rules` has `host`, `path` and a `verdict` of allow or block. A rule matches its host and all
    subdomains if the URL's path starts with the rule's. The longest rule takes precedence, then
    the longer host, then block. If no rule matches, `rule` is null and the verdict is `default`.

    Each URL is exploded into combinations of host suffix and path prefix. These are prefiltered by
    a semi join on the first `prefix_bytes` of the rule digests, a table that can be broadcast even
    when the rules are far too large. Only the remaining candidates are joined to the rules and
    verified by full digest. URLs that share the same `_RULE_JOIN_KEYS` are evaluated only once.

    The host follows the first '://', with A to Z lowercased and any port kept. A URL that is null
    or lacks '://' has an empty host and path, and matches no rule. A null rule path is treated as
    empty, and rules without a host or a known verdict are ignored. Duplicate rows are preserved.
    """
    url = text_or_empty("url")
    parsed = pages.select(
        row_as_struct(pages),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumn("host", ascii_lower(F.col("host")))
    hashed_rules = checkpoint_to_parquet(
        _with_digests(_normalise_rules(rules), F.col("rule"), prefix_bytes)
    )
    rule_shapes = _Shapes.of(hashed_rules)
    parsed = parsed.withColumns(rule_shapes.stem())
    expanded_keys = rule_shapes.expand(parsed.select(*_RULE_JOIN_KEYS).distinct())
    candidates = lookup_join(
        _with_digests(expanded_keys, F.concat("suffix", "path_prefix"), prefix_bytes),
        hashed_rules.select("hash_prefix"),
        ["hash_prefix"],
        "left_semi",
    )
    precedence = F.struct(
        F.length("rule").alias("n_chars"),
        F.length("rule_host").alias("n_host"),
        "verdict",
        "rule",
    )
    best_matches = checkpoint_to_parquet(
        lookup_join(
            candidates,
            hashed_rules.withColumnRenamed("digest", "rule_digest"),
            ["hash_prefix"],
        )
        .where("digest = rule_digest")
        .groupBy(*_RULE_JOIN_KEYS)
        .agg(F.max(precedence).alias("winner"))
        .select(*_RULE_JOIN_KEYS, "winner.rule", "winner.verdict")
    )
    joined = lookup_join(parsed, best_matches, _RULE_JOIN_KEYS, "left")
    return with_results(
        joined, "host", "path", "rule", verdict=F.coalesce("verdict", F.lit(default))
    )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    return (
        rules.select(
            ascii_lower(text_or_empty("host")).alias("rule_host"),
            text_or_empty("path").alias("rule_path"),
            "verdict",
        )
        .where(
            "verdict IN ('allow', 'block') AND rule_host != '' AND NOT contains(rule_host, '/')"
        )
        # URL paths are empty or start with '/'. Any other path would extend the host on concat.
        .where("rule_path = '' OR startswith(rule_path, '/')")
        .withColumn("rule", F.concat("rule_host", "rule_path"))
    )


def _with_digests(df: DataFrame, expression: Column, prefix_bytes: int) -> DataFrame:
    return df.withColumn("digest", F.unhex(F.sha2(expression, 256))).withColumn(
        "hash_prefix", F.substring("digest", 1, prefix_bytes)
    )


class _Shapes(NamedTuple):
    """The distinct host label counts and path lengths in the rules.

    A rule can only match a suffix with the same label count and a prefix of the same length, so
    generating only these loses no matches and bounds the number of rows for very long URLs.
    """

    label_counts: list[int]
    folder_lengths: list[int]
    other_lengths: list[int]

    @classmethod
    def of(cls, rules: DataFrame) -> "_Shapes":
        path_length = F.length("rule_path")
        is_folder = F.col("rule_path").endswith("/")
        rule_stats = rules.agg(
            F.collect_set(_count_host_labels("rule_host")),
            F.collect_set(F.when(is_folder, path_length)),
            F.collect_set(F.when(~is_folder, path_length)),
        )
        return cls(*map(sorted, rule_stats.first()))

    def stem(self) -> dict[str, Column]:
        """Derive the `_RULE_JOIN_KEYS` columns from `host` and `path`."""
        max_path_length = max(self.folder_lengths + self.other_lengths, default=0)
        return {
            "host_end": F.substring_index(
                "host", ".", -max(self.label_counts, default=0)
            ),
            "path_start": F.left("path", F.lit(max_path_length)),
        }

    def expand(self, url_keys: DataFrame) -> DataFrame:
        """Explode each join key into every combination of host `suffix` and `path_prefix`."""
        host, path = map(F.col, _RULE_JOIN_KEYS)
        label_counts, folder_lengths, other_lengths = (
            F.lit(n).cast("array<int>") for n in self
        )
        suffixes = F.transform(
            F.filter(label_counts, lambda n: n <= _count_host_labels("host_end")),
            lambda n: F.call_function("substring_index", host, F.lit("."), -n),
        )
        prefix_lengths = F.array_union(
            F.filter(folder_lengths, lambda n: F.substr(path, n, F.lit(1)) == "/"),
            F.filter(other_lengths, lambda n: n <= F.length(path)),
        )
        return url_keys.withColumn("suffix", F.explode(suffixes)).withColumn(
            "path_prefix",
            F.explode(F.transform(prefix_lengths, lambda n: F.left(path, n))),
        )


def _count_host_labels(host_col: str) -> Column:
    return F.size(F.split(host_col, r"\."))
