"""Shared helpers for operator input and output rows.

An operator returns its input with result columns added, as `withColumns` does: a result replaces a
column of the same name, and all others pass through unchanged. Internally, the input is packed into
a single `row` struct so that the caller's column names cannot collide with intermediate columns.

Corpus-wide processing uses hashes and offsets. Its findings are joined back to the documents on both
id and text hash, so rows with duplicate or null ids still get the findings for their own text. Texts
are shuffled at most once, and not at all if the findings are small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrack.operators.joins import lookup_join
from sharetrack.session import checkpoint_to_parquet

DOCUMENT_KEY = ("doc_id", "text_hash")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct, casting void columns to string so Parquet can store them."""
    fields = [
        quoted(name).cast("string").alias(name) if dtype == "void" else quoted(name)
        for name, dtype in df.dtypes
    ]
    return F.struct(*fields).alias("row")


def with_results(df: DataFrame, *names: str, **results: Column) -> DataFrame:
    """Unpack the `row` struct and add the named intermediate columns and `results`."""
    results = {name: F.col(name) for name in names} | results
    passthrough_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    # Compute results first: in a single select, a name could resolve to an unpacked column by mistake.
    results_df = df.select(
        "row", *(result.alias(name) for name, result in results.items())
    )
    return results_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *results
    )


def materialise_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Checkpoint each `row` with `extra_cols` and a unique `row_id` that distinguishes duplicate rows."""
    return checkpoint_to_parquet(
        df.select(
            F.monotonically_increasing_id().alias("row_id"),
            row_as_struct(df),
            *(column.alias(name) for name, column in extra_cols.items()),
        )
    )


def document_key() -> list[Column]:
    """Build the `DOCUMENT_KEY` columns from `doc_id` and `text`."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty("text")).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's key and `text`, replacing null text with the empty string."""
    return docs.select(*document_key(), text_or_empty("text").alias("text"))


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join each document, as `row` and non-null `text`, to its single row of checkpointed `findings`."""
    keyed_docs = docs.select(*document_key(), row_as_struct(docs))
    joined = lookup_join(
        keyed_docs, findings, DOCUMENT_KEY, how, nulls_match=True, cheap_key="doc_id"
    )
    return joined.withColumn("text", text_or_empty("row.text"))
