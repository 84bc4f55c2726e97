"""Small test corpora. All words, names and addresses are synthetic."""

import os
from random import Random

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ka lo mi ren tus va ne sho pil da or um ex bri fa go".split()

# Names the operators use for their intermediate and output columns.
_CONFLICTING_COLUMNS = """
    row row_id text_hash kept rank key keys group count term position dropped lines found hidden
    window node shard fingerprint contaminated n_dropped host digest _salt _bucket _slice
""".split()


def make_text(n_words: int, seed: int) -> str:
    """Generate one line of lowercase words. Different seeds share no long n-grams."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def make_documents(spark, texts, lang: str | None = "en") -> DataFrame:
    """Build a documents DataFrame from texts (assigned IDs from 0) or (id, text) pairs."""
    pairs = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    rows = [
        (doc_id, text, lang, "made up", text and len(text) or 0)
        for doc_id, text in pairs
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return nulls, blanks, very long texts and words, duplicate rows, and duplicate or null IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c\n"),
        (4, "one"),
        (5, make_text(80, 5)),
        (5, make_text(80, 5)),
        (6, make_text(90, 6)),
        (6, make_text(70, 7)),
        (None, make_text(75, 8)),
        (None, None),
        (-7, "\n".join(make_text(40, seed) for seed in range(100, 1100))),
        (8, "x" * 200_000),
        (9, "\ufeffİÉ Σς 漢字かな 😀\x00\u00a0a\u2003 b\x85 <|endoftext|>  [ ] it's"),
        (2**63 - 1, "la " * 3000),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names or types could break an operator."""
    conflicting_columns = {name: F.lit("mine") for name in _CONFLICTING_COLUMNS}
    edge_case_columns = {
        "a.b": F.lit(1),
        "untyped": F.lit(None),
        "tags": F.create_map(F.lit("k"), F.lit(1)),
    }
    return df.withColumns(conflicting_columns | edge_case_columns)


def make_duckdb(**tables: DataFrame):
    """Create an in-process DuckDB connection with the given DataFrames registered by name."""
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return connection


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
