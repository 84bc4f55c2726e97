"""Redact personal identifiers and the quasi-identifiers that could be used to re-identify them.

Every email, IP address, card and phone number is a protected entity c with information content
IC(c) = -log2 p(c) bits, of which a term t discloses PMI(c; t) = log2 p(c | t) - log2 p(c). A term that
discloses nearly all of it, such as a rare surname beside an address, is as sensitive as the entity
(Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization", 2016).

Probabilities are estimated over the whole corpus. A term co-occurs with an entity if it is inside
the entity's context window. Identical contexts of an entity count once, so duplicate documents add
no evidence.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetrack.llm.identifiers import IDENTIFIER_TYPES, find_identifier_spans
from sharetrack.llm.rows import (
    DOCUMENT_KEY,
    join_findings,
    select_keyed_texts,
    with_results,
)
from sharetrack.llm.spans import (
    between,
    encode_fixed_width,
    let,
    find_match_spans,
    preceding_max_ends,
    replace_spans,
)
from sharetrack.operators.joins import lookup_join
from sharetrack.session import checkpoint_to_parquet

_LETTER = r"[\p{L}\p{M}\p{N}]"
_WORD = f"{_LETTER}++"

Generaliser = Callable[[Column], Column]


def opening_letters(word: Column) -> Column:
    """Generalise a word to its two-character prefix: Kowalczyk to Ko*, 90210 to 90*."""
    return F.concat(F.left(word, F.lit(2)), F.lit("*"))


def sanitise(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    min_bits: float = 4.0,
    min_contexts: int = 3,
    context_chars: int = 60,
    generalise: Generaliser = opening_letters,
) -> DataFrame:
    """Redact identifiers and sensitive words from each `text`, and add their `spans`.

    A word within `context_chars` of an identifier is sensitive if it discloses at least the fraction
    `max_disclosure` of that identifier's information content, and at least `min_bits`. It is redacted
    throughout the documents where the two co-occur. If they co-occur in at least `min_contexts` distinct
    contexts, it is redacted in every document, with or without the identifier. Case is ignored.

    An identifier is replaced by its kind, such as [EMAIL]. A word is replaced by `generalise(word)`,
    or by [REMOVED] if the generalisation is also sensitive. Spans have a `kind` and `start` and `end`
    offsets into the input text, and are ordered by start, then kind. Words have the kind 'term'.

    Null or empty texts are unchanged and have no spans. Duplicate rows are kept and get identical results.
    """
    texts = select_keyed_texts(docs)
    contexts = checkpoint_to_parquet(
        _extract_entity_contexts(texts, context_chars, generalise)
    )
    doc_terms = texts.select(
        *DOCUMENT_KEY,
        F.explode(_extract_term_hashes(F.col("text"), generalise)).alias("term"),
    )
    revealed_bits = F.col("revealed_bits")
    sensitive_pairs = checkpoint_to_parquet(
        _compute_disclosures(contexts, doc_terms, docs.count())
        .where(
            (revealed_bits >= max_disclosure * F.col("entity_bits"))
            & (revealed_bits >= min_bits)
        )
        .select("entity", "term", "n_contexts")
    )
    cooccurrences = contexts.select(
        *DOCUMENT_KEY, "entity", F.explode("terms").alias("term")
    )
    redactions = lookup_join(
        cooccurrences, sensitive_pairs, ["entity", "term"], "left_semi"
    ).select(*DOCUMENT_KEY, "term")
    global_terms = sensitive_pairs.where(F.col("n_contexts") >= min_contexts).select(
        "term"
    )
    if not global_terms.isEmpty():
        global_redactions = lookup_join(
            doc_terms,
            checkpoint_to_parquet(global_terms.distinct()),
            ["term"],
            "left_semi",
        )
        redactions = redactions.unionByName(global_redactions)
    findings = redactions.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("term").alias("hidden")
    )
    return _redact_texts(
        join_findings(docs, checkpoint_to_parquet(findings)), generalise
    )


def _hash_term(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def _extract_term_hashes(text: Column, generalise: Generaliser) -> Column:
    """Return the distinct hashes of a text's words and their generalisations."""
    return let(
        F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD), 0)),
        lambda words: F.array_distinct(
            F.transform(
                F.concat(words, F.array_distinct(F.transform(words, generalise))),
                _hash_term,
            )
        ),
    )


def _extract_entity_contexts(
    texts: DataFrame, context_chars: int, generalise: Generaliser
) -> DataFrame:
    """Return the sorted `terms` in and around the mentions of each `entity` in each row."""

    def extract_context(span: Column, encoded_text: Column) -> Column:
        # Read one extra character on each side to detect words truncated by the window.
        margin = context_chars + 1
        context = between(encoded_text, span["start"], span["end"] + 2 * margin)
        trimmed_context = F.regexp_replace(
            context, rf"\A{_WORD}|(?<!{_LETTER}){_WORD}\z", ""
        )
        # Normalise numbers to digits so that formatting does not create distinct entities.
        is_number = span["kind"].isin("card", "phone")
        digits = F.when(is_number, F.regexp_replace(span["value"], "[^0-9]", ""))
        entity = F.xxhash64(span["kind"], digits.otherwise(F.lower(span["value"])))
        return F.struct(
            entity.alias("entity"),
            _extract_term_hashes(trimmed_context, generalise).alias("terms"),
        )

    def extract_contexts(spans: Column) -> Column:
        padding = F.lit(" " * (context_chars + 1))
        padded = encode_fixed_width(F.concat(padding, F.col("text"), padding))
        contexts = let(
            padded,
            lambda encoded: F.transform(
                spans, lambda span: extract_context(span, encoded)
            ),
        )
        return F.when(F.size(spans) > 0, contexts)

    mentions = checkpoint_to_parquet(
        texts.withColumn("row_id", F.monotonically_increasing_id()).select(
            "row_id",
            *DOCUMENT_KEY,
            F.inline(let(find_identifier_spans(F.col("text")), extract_contexts)),
        )
    )
    terms = F.sort_array(F.array_distinct(F.flatten(F.collect_list("terms"))))
    return (
        mentions.groupBy("row_id", *DOCUMENT_KEY, "entity")
        .agg(terms.alias("terms"))
        .drop("row_id")
    )


def _compute_disclosures(
    contexts: DataFrame, doc_terms: DataFrame, n_docs: int
) -> DataFrame:
    """Compute `entity_bits` (IC) and `revealed_bits` (PMI) for each co-occurring entity-term pair."""
    distinct_contexts = checkpoint_to_parquet(
        contexts.groupBy("entity", "terms").count()
    )
    entity_counts = checkpoint_to_parquet(
        distinct_contexts.groupBy("entity").agg(F.count("*").alias("n_entity"))
    )
    pair_counts = checkpoint_to_parquet(
        distinct_contexts.select("entity", F.explode("terms").alias("term"), "count")
        .groupBy("entity", "term")
        .agg(F.count("*").alias("n_contexts"), F.sum("count").alias("n_together"))
    )
    doc_frequencies = checkpoint_to_parquet(
        doc_terms.groupBy("term")
        .agg(F.count("*").alias("n_term"))
        .join(pair_counts.select("term").distinct(), "term", "left_semi")
    )
    entity_bits = F.log2(F.lit(n_docs) / F.col("n_entity"))
    p_entity_given_term = F.expr("n_contexts / (n_contexts + n_term - n_together)")
    return lookup_join(
        lookup_join(pair_counts, doc_frequencies, ["term"]), entity_counts, ["entity"]
    ).withColumns(
        {
            "entity_bits": entity_bits,
            "revealed_bits": entity_bits + F.log2(p_entity_given_term),
        }
    )


def _redact_texts(annotated_docs: DataFrame, generalise: Generaliser) -> DataFrame:
    text = F.col("text")
    sensitive_terms = F.col("hidden")

    def mask_identifier(span: Column) -> Column:
        return span.withField(
            "value", F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        )

    def drop_covered_terms(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda s, i: (s["kind"] != "term") | (s["end"] > max_ends[i])
            )

        return let(preceding_max_ends(spans), filter_spans)

    def to_output_span(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("kind", "start", "end")))

    term_spans = F.when(
        sensitive_terms.isNotNull(), _word_spans(text, sensitive_terms, generalise)
    ).otherwise(F.array())
    spans = F.sort_array(
        F.concat(F.transform(find_identifier_spans(text), mask_identifier), term_spans)
    )
    redacted_text = replace_spans(text, F.col("found"), lambda span: span["value"])
    return with_results(
        annotated_docs.withColumn("found", let(spans, drop_covered_terms)),
        text=F.when(F.col("row.text").isNotNull(), redacted_text),
        spans=F.transform("found", to_output_span),
    )


def _word_spans(
    text: Column, sensitive_terms: Column, generalise: Generaliser
) -> Column:
    """Return the spans of words whose hashes are in `sensitive_terms`, with the replacement as `value`."""
    # Hash the terms into buckets to avoid quadratic lookup time on long texts with many terms.
    n_buckets = F.ceil(F.sqrt(F.size(sensitive_terms))).cast("int")

    def get_bucket_id(term: Column) -> Column:
        return F.pmod(term, n_buckets).cast("int")

    def find_sensitive_spans(buckets: Column) -> Column:
        def is_sensitive(word: Column) -> Column:
            return let(
                _hash_term(word),
                lambda term: F.array_contains(buckets[get_bucket_id(term)], term),
            )

        def to_replacement_span(span: Column) -> Column:
            generalised = generalise(span["value"])
            return F.struct(
                span["start"].alias("start"),
                F.lit(len(IDENTIFIER_TYPES)).alias("order"),
                span["end"].alias("end"),
                F.lit("term").alias("kind"),
                F.coalesce(
                    F.when(~is_sensitive(generalised), generalised), F.lit("[REMOVED]")
                ).alias("value"),
            )

        matches = F.filter(
            find_match_spans(text, _WORD), lambda span: is_sensitive(span["value"])
        )
        return F.transform(matches, to_replacement_span)

    term_buckets = F.transform(
        F.sequence(F.lit(0), n_buckets - 1),
        lambda bucket_id: F.filter(
            sensitive_terms, lambda term: get_bucket_id(term) == bucket_id
        ),
    )
    return let(term_buckets, find_sensitive_spans)
