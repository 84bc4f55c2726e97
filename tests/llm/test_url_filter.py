"""Test URL rule matching against plain string comparison. All hosts are synthetic."""

from random import Random

from sharetrack.llm.queries import URL_RULES, read_table, url_verdicts
from sharetrack.llm.url_filter import filter_urls
from sharetrack.operators.joins import BROADCAST_LIMIT_SETTING
from tests.comparison import assert_matches_sql
from tests.llm.corpus import make_duckdb, with_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"


def make_pages(spark, urls):
    return spark.createDataFrame(
        [(None, url) for url in urls], "page_id long, url string"
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/a?x=/b": (
            "www.example.com",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/#top": ("m.example.com", "example.com/en/", "block"),
        "http://example.com/EN/": ("example.com", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "com/", "allow"),
        "http://example.com": ("example.com", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", None, "allow"),
        "x://É.NET/fr/://a.com/": ("É.net", "net/fr/", "block"),
        "example.com/en/": ("", None, "allow"),
        "": ("", None, "allow"),
        None: ("", None, "allow"),
    }
    long_url = "http://" + "a." * 20_000 + "net/es" + "/b" * 20_000
    pages_df = make_pages(spark, [*expected, *expected, long_url])
    result_df = filter_urls(with_conflicting_columns(pages_df), spark.sql(URL_RULES))
    actual = {row.url: (row.host, row.rule, row.verdict) for row in result_df.collect()}
    assert actual.pop(long_url)[1:] == ("net/es/", "block") and actual == expected
    verdicts_df = result_df.select("page_id", "host", "path", "rule", "verdict")
    assert_matches_sql(verdicts_df, make_duckdb(pages=pages_df), "url_verdicts")


def test_hash_prefix_collisions_do_not_affect_results(spark, as_if_large):
    rng = Random(3)

    def generate_host():
        return ".".join(rng.choices("abc", k=rng.randint(1, 4)))

    def generate_path():
        return rng.choice(
            ["", *["/" + "".join(rng.choices("xy/", k=n)) for n in range(5)]]
        )

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    invalid_rules = [(None, "/", "block"), ("a", "/", None), ("a", "b/", "allow")]
    urls = [f"http://{generate_host()}{generate_path()}" for _ in range(400)] + [
        "http://a.b/x"
    ] * 200
    rows = filter_urls(
        make_pages(spark, urls),
        spark.createDataFrame(rules + invalid_rules, RULES_SCHEMA),
        "block",
        prefix_bytes=1,
    ).collect()
    assert len(rows) == len(urls)
    for row in rows:
        matching_rules = [
            (len(host + path), len(host), verdict, host + path)
            for host, path, verdict in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.verdict, row.rule) == max(matching_rules, default=("block", None))[
            -2:
        ]


def test_url_parts_irrelevant_to_rules_do_not_cause_a_shuffle(
    spark, as_if_large, configure, capsys
):
    configure({BROADCAST_LIMIT_SETTING: "2000"})
    pages_df = make_pages(
        spark, [f"http://{n}.m.example.com/en/{n}" for n in range(500)]
    )
    result_df = filter_urls(pages_df, spark.sql(URL_RULES))
    result_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert result_df.groupBy("rule").count().collect() == [("example.com/en/", 500)]


def test_sample_page_verdicts_match_sql(spark, medium_dir):
    connection = make_duckdb(pages=read_table(spark, medium_dir, "pages"))
    assert_matches_sql(url_verdicts(spark, medium_dir), connection, "url_verdicts")


def test_handles_empty_pages_or_rules(spark):
    assert filter_urls(make_pages(spark, []), spark.sql(URL_RULES)).collect() == []
    result_df = filter_urls(
        make_pages(spark, ["a://b/"]), spark.createDataFrame([], RULES_SCHEMA)
    )
    assert result_df.select("rule", "verdict").collect() == [(None, "allow")]
