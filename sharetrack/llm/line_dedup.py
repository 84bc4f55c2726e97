"""Deduplicate lines shared by many documents, such as banners and licence notices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetrack.llm.rows import (
    DOCUMENT_KEY,
    join_findings,
    select_keyed_texts,
    with_results,
)
from sharetrack.llm.spans import ascii_lower
from sharetrack.operators.joins import lookup_join
from sharetrack.session import checkpoint_to_parquet

_WHITE_SPACE = " \t\n\x0b\x0c\r"

# Use two 64-bit hashes per line, since a single hash would collide at a trillion lines.
_LINE_HASH_COLUMNS = ("hash_a", "hash_b")


def dedup_lines(
    docs_df: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Remove lines that appear in at least `min_docs` documents from each `text`.

    Texts are split on LF. Lines are compared after trimming ASCII whitespace and lowercasing A-Z;
    those shorter than `min_chars` code points are ignored. A common line is kept only in the
    largest `doc_id` containing it. Adds `n_lines` (counted before removal) and `n_dropped`.

    Null or empty text counts as one line and is unchanged. Rows sharing an ID count as one document,
    but all are returned. Null-ID rows have common lines removed but do not count towards `min_docs`.
    """
    line_hashes_df = checkpoint_to_parquet(_hash_lines(docs_df, min_chars))
    common_lines_df = checkpoint_to_parquet(
        line_hashes_df.groupBy(*_LINE_HASH_COLUMNS)
        .agg(
            F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper")
        )
        .where(F.col("n_docs") >= min_docs)
        .drop("n_docs")
    )
    dropped_positions_df = checkpoint_to_parquet(
        lookup_join(line_hashes_df, common_lines_df, _LINE_HASH_COLUMNS)
        .where("NOT doc_id <=> keeper")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("position").alias("dropped"))
    )
    return _reassemble_texts(join_findings(docs_df, dropped_positions_df))


def _hash_lines(docs_df: DataFrame, min_chars: int) -> DataFrame:
    key = F.col("key")
    return (
        select_keyed_texts(docs_df)
        .select(
            *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE)))
        .where(F.length("line") >= min_chars)
        .withColumn("key", ascii_lower(F.col("line")))
        .select(
            *DOCUMENT_KEY,
            "position",
            F.xxhash64(key).alias("hash_a"),
            F.xxhash64(F.octet_length(key), key).alias("hash_b"),
        )
    )


def _reassemble_texts(annotated_df: DataFrame) -> DataFrame:
    lines = F.col("lines")
    dropped_positions = F.col("dropped")
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
    )
    deduped_text = F.array_join(
        F.transform(retained_positions, lambda position: lines[position]), "\n"
    )
    return with_results(
        annotated_df.withColumn("lines", F.split("text", "\n")),
        text=F.when(dropped_positions.isNotNull(), deduped_text).otherwise(
            F.col("row.text").cast("string")
        ),
        n_lines=F.size(lines).cast("long"),
        n_dropped=F.coalesce(F.array_size(dropped_positions), F.lit(0)).cast("long"),
    )
