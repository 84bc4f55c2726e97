"""Test PII redaction against reference regexes. All names, addresses and numbers are synthetic."""

import hashlib
import re
from collections import Counter
from random import Random

from pyspark.sql import functions as F

from sharetrack.llm.identifiers import find_identifier_spans
from sharetrack.llm.pii import sanitise
from sharetrack.llm.queries import personal_data_report, read_table
from tests.llm.corpus import (
    make_documents,
    make_edge_case_texts,
    with_conflicting_columns,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(text)[::-1])
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def filler(seed, n_words=30):
    common_words = (
        "the of and to in is for on with as by at from kind write mail".split()
    )
    return " ".join(Random(seed).choices(common_words, k=n_words))


def test_identifier_spans_match_reference_regexes(spark):
    rng = Random(2)
    parts = [
        *"@.+- (é😀_",
        "a",
        "b.c",
        "x@y.z",
        "1.2",
        "255",
        "256",
        "0" * 11,
        "4242 4242",
        "+47",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(1500)]
    texts += [
        "+4242424242424 1.2.3.4@a.b_c@d.e",
        "0000000000001.2.3.4 99999999999.1.1.1.1",
    ]
    rows = (
        make_documents(spark, texts)
        .select("text", find_identifier_spans(F.col("text")))
        .collect()
    )
    for text, spans in rows:
        assert [
            (span.kind, span.start, span.end) for span in spans
        ] == find_reference_spans(text)
    assert {span.kind for _, spans in rows for span in spans} == set(
        REFERENCE_PII_RULES
    )


def test_term_associated_with_one_identifier_is_masked_in_all_documents(
    spark, as_if_large
):
    email_texts = [
        f"{filler(n)} Kimbrell Zyx k@example.org {filler(n + 50)}" for n in range(6)
    ]
    ip_text = "the Quux 10.0.0.1 of"
    duplicate_texts = [f"Wombat +47 555 01 234 {filler(9)}"] * 20
    other_texts = [f"{filler(10)} KIMBRELL.", "a wombat", *map(filler, range(100, 400))]
    rows = (
        sanitise(
            make_documents(
                spark, [*email_texts, ip_text, *duplicate_texts, *other_texts]
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert rows[0].text == f"{filler(0)} Ki* [REMOVED] [EMAIL] {filler(50)}"
    assert rows[6].text == "the [REMOVED] [IP] of"
    assert rows[6].spans == [("term", 4, 8), ("ip", 9, 17)]
    # The 20 duplicates count as one context, and another document has the term without the phone number.
    assert rows[7].text == f"Wombat [PHONE] {filler(9)}"
    assert [row.text for row in rows[27:]] == [f"{filler(10)} KI*.", *other_texts[1:]]


def test_handles_edge_case_rows_and_long_repetitive_texts(spark):
    repetitive_rows = [
        (20, "1" * 100_000),
        (21, "1 " * 50_000),
        (22, "a" * 200_000 + "@ 1.1"),
    ]
    dense_pii_rows = [
        (23, "a@" + "b." * 30_000 + "c"),
        (24, " ".join(f"u{n}@a.b" for n in range(3000))),
    ]
    overlap_row = (25, "call +4242424242422 now")
    docs_df = make_documents(
        spark,
        [
            *make_edge_case_texts(),
            *repetitive_rows,
            *dense_pii_rows,
            overlap_row,
            overlap_row,
        ],
    )
    sanitised_df = sanitise(with_conflicting_columns(docs_df), min_bits=9)
    actual = Counter(sanitised_df.select("doc_id", "text").collect())
    masked_rows = [
        (23, "[EMAIL]"),
        (24, " ".join(["[EMAIL]"] * 3000)),
        *[(25, "call [PHONE] now")] * 2,
    ]
    assert actual == Counter([*make_edge_case_texts(), *repetitive_rows, *masked_rows])


def test_sample_report_lists_all_identifiers_and_no_spans_for_clean_documents(
    spark, medium_dir
):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    report = personal_data_report(spark, medium_dir).collect()
    assert len(report) == len(texts) and any(row.n_terms for row in report)
    for row in report:
        spans = find_reference_spans(texts[row.doc_id])
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert (
            ",".join(s for s in row.spans.split(",") if not s.startswith("term"))
            == serialised_spans
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        )
        assert spans or not row.spans


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_documents(spark, [])).collect() == []
