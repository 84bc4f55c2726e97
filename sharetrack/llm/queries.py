"""Queries that run each operator on a full table from an input directory, with production settings.

Results are compact enough to audit: where an operator returns texts or token ids, these queries
return their counts and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.llm.decontamination import flag_contaminated
from sharetrack.llm.html.extraction import extract_main_text
from sharetrack.llm.identifiers import IDENTIFIER_TYPES
from sharetrack.llm.line_dedup import dedup_lines
from sharetrack.llm.packing import tokenise_and_chunk, pack_pieces
from sharetrack.llm.pii import sanitise
from sharetrack.llm.quality import rate_quality
from sharetrack.llm.rows import text_or_empty
from sharetrack.llm.sharding import assign_shards
from sharetrack.llm.simhash import near_duplicate_groups
from sharetrack.llm.substring_dedup import dedup_substrings
from sharetrack.llm.url_filter import filter_urls
from sharetrack.sources.inputs import input_path

# The crawl policy.
URL_RULES = """
    VALUES
        ('allow', 'com', '/'),
        ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'),
        ('block', 'net', '/fr/')
    AS rules(verdict, host, path)
"""


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `pages` or `benchmark` table."""
    return spark.read.parquet(input_path(input_dir, name))


def _read_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "documents").select("doc_id", "text")


def _listed(spans: Column, *fields: str) -> Column:
    """Serialise spans to a string, with ':' between fields and ',' between spans."""
    span_strings = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(span_strings, ",")


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's word statistics, tokeniser fertility and `kept` flag."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text", "lang")
    return rate_quality(docs, keep_text=False).drop("lang")


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page by matching its URL against the crawl policy."""
    urls = read_table(spark, input_dir, "pages").select("page_id", "url")
    return filter_urls(urls, spark.sql(URL_RULES)).drop("url")


def line_dedup_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's total and dropped line counts, with a digest of the deduplicated text."""
    return dedup_lines(_read_texts(spark, input_dir), min_chars=40, min_docs=5).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the packed position of each document chunk, with a checksum instead of its token ids."""
    chunks = tokenise_and_chunk(
        docs, "byte_bpe_50k.json", sequence_length=2048, end_id=0
    )
    checksummed_chunks = chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(checksummed_chunks, sequence_length=2048)


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return each chunk's position."""
    return build_packing_plan(_read_texts(spark, input_dir))


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document, returning the text and the removed spans."""
    return dedup_substrings(_read_texts(spark, input_dir)).select(
        "doc_id",
        (F.col("n_removed_chars") > 0).alias("has_repeats"),
        F.size("removed").cast("long").alias("n_removed_spans"),
        "n_removed_chars",
        _listed(F.col("removed"), "start", "end").alias("removed_spans"),
        "text",
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different values."""
    benchmark = read_table(spark, input_dir, "benchmark")
    return flag_contaminated(_read_texts(spark, input_dir), benchmark).drop("text")


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's identifier and sensitive-word spans, with a digest of its sanitised text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitise(_read_texts(spark, input_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_TYPES
        ),
        F.sha2(
            _listed(filter_spans(*IDENTIFIER_TYPES), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _listed(F.col("spans"), "kind", "start", "end").alias("spans"),
        F.size(filter_spans("term")).cast("long").alias("n_terms"),
        F.sha2(text_or_empty("text"), 256).alias("sanitised_sha256"),
    )


def near_duplicate_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    groups = near_duplicate_groups(
        _read_texts(spark, input_dir), shingle_words=4, max_distance=4
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page, using a labeller trained on a sample of the pages."""
    pages = read_table(spark, input_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")


def shard_assignments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Partition all documents into 16 shards of equal row count, co-locating identical texts."""
    text_bytes = text_or_empty("text").cast("binary")
    doc_metadata = _read_texts(spark, input_dir).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.unhex(F.md5(text_bytes)).alias("digest"),
    )
    return assign_shards(doc_metadata, link_keys=F.array("digest"), n_shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
