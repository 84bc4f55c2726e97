"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT_DIR OUTPUT_DIR

Each stage reads the full output of the previous one and is checkpointed to Parquet before the next
starts. All but the last preserve the input columns and pass extra columns through unchanged. Empty
input produces empty output. See each stage's operator for other edge cases.
"""

import sys
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.llm.decontamination import flag_contaminated
from sharetrack.llm.line_dedup import dedup_lines
from sharetrack.llm.packing import assemble_sequences, tokenise_and_chunk, pack_pieces
from sharetrack.llm.quality import rate_quality
from sharetrack.llm.queries import build_packing_plan, read_table
from sharetrack.llm.rows import quoted
from sharetrack.llm.simhash import drop_near_duplicates
from sharetrack.session import build_session, checkpoint_to_parquet

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_READ_COLUMNS = ("doc_id", "text", "lang", "n_chars")


def _preserve_unused_columns(stage: Stage) -> Stage:
    """Alias pass-through columns so a stage cannot overwrite them, and drop any columns it adds."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aliases = [
            name if name in _READ_COLUMNS else f"given_{name}" for name in docs.columns
        ]
        result_df = stage(spark, docs.toDF(*aliases), sf_dir)
        return result_df.select(*map(quoted, aliases)).toDF(*docs.columns)

    return wrapper


@_preserve_unused_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text."""
    return rate_quality(docs).where("kept")


@_preserve_unused_columns
def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines duplicated across many documents and update `n_chars`. No rows are dropped."""
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return dedup_lines(docs, min_chars=40, min_docs=5).withColumn("n_chars", n_chars)


@_preserve_unused_columns
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


@_preserve_unused_columns
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain an item from the `benchmark` table in `sf_dir`."""
    return flag_contaminated(docs, read_table(spark, sf_dir, "benchmark")).where(
        "NOT contaminated"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of every document chunk in the packed 2,048-token sequences."""
    return build_packing_plan(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def _apply_stages(
    stages: Sequence[tuple[str, Stage]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    df = read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        df = checkpoint_to_parquet(stage(spark, df, sf_dir))
    return df


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packing plan."""
    return _apply_stages(STAGES, spark, sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sequences planned by `run`, with their token ids. This is what the CLI writes."""
    return assemble_sequences(
        pack_pieces(tokenise_and_chunk(_apply_stages(STAGES[:-1], spark, sf_dir)))
    )


if __name__ == "__main__":
    input_dir, output_dir = sys.argv[1:]
    training_sequences(build_session("corpus pipeline"), input_dir).write.parquet(
        output_dir
    )
