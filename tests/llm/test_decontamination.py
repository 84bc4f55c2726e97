"""Test decontamination with injected benchmark leaks. All questions and people are fictional."""

from collections import Counter

from sharetrack.llm.decontamination import find_leaks, flag_contaminated
from sharetrack.llm.queries import benchmark_leaks, read_table
from sharetrack.llm.templates import LITERAL, NAME, NUMBER, UNIT, Templates
from sharetrack.llm.words import Words
from tests.llm.corpus import (
    make_documents,
    make_edge_case_texts,
    make_text,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{} walks {} to school while {} rides {} more. If {} waits {} for {} at the gate, how much "
    "later than {} does {} get home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "3 km", "Ann", "5 km", "Tom", "10 minutes", "Ann", "Ann", "Tom"
)

# Word problem placeholders: A and B are names, x, y and z are numbers, and u is a unit or count noun.
WORD_PROBLEM_TEMPLATES = (
    "{A} has {x} {u} and {B} has {y} {u}. {A} gives {z} {u} to {B}. Who has more now?",
    "{A} ran {x} {u} on Monday, {y} {u} on Tuesday and {z} {u} on Friday. How far did {A} run?",
    "A tank holds {x} {u}. {A} adds {y} {u} and {B} takes out {z} {u}. What is left in it?",
    "{A} buys {x} {u} for ${y} each and sells them to {B} for ${z}. What does {A} earn by that?",
    "Wenn {A} erst {x} {u} und dann {y} {u} fährt, {B} aber nur {z} {u}, wer kommt dann weiter?",
    "{A} achète {x} {u} et en donne {y} à {B}, qui a déjà {z} {u}. Combien en a {B} à la fin ?",
    "{A} camina {x} {u} por la mañana y {y} {u} por la tarde. ¿Cuánto le falta para {z} {u}?",
)


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def collect_contamination_flags(spark, texts, items):
    flagged_df = flag_contaminated(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    return flagged_df.orderBy("doc_id").select("item_id", "reparameterised").collect()


def test_values_become_typed_placeholders():
    templates = Templates(
        Words(["Tom ran 5km", "Mary Ann ran 1,250.5 miles", "The miles of two"])
    )
    sentence_kinds = [NAME, LITERAL, NUMBER, UNIT]
    assert templates.kinds.tolist() == [
        *sentence_kinds,
        *sentence_kinds,
        LITERAL,
        LITERAL,
        LITERAL,
        NUMBER,
    ]
    assert templates.hashes[:4].tolist() == templates.hashes[4:8].tolist()


def test_flags_reparameterised_items_only_if_substitutions_are_consistent(spark):
    people = ("Mary Lou", "Bob")
    consistent = QUESTION_TEMPLATE.format(
        people[0],
        "twelve miles",
        "Bob",
        "2.5 miles",
        people[0],
        "1 hour",
        "Bob",
        *people[::-1],
    )
    inconsistent = QUESTION_TEMPLATE.format(
        "Al", "1 m", "Bo", "2 ft", "Cy", "3 days", "Di", "Ed", "Flo"
    )
    texts = [
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION.upper().replace(" ", "\n"),
        consistent,
        inconsistent,
        "",
    ]
    embedded = [
        f"{make_text(30, n)} {text} {make_text(30, n + 10)}"
        for n, text in enumerate(texts)
    ]
    assert collect_contamination_flags(spark, embedded, [(7, ORIGINAL_QUESTION)]) == [
        (7, False),
        (7, False),
        (7, True),
        (None, False),
        (None, False),
    ]


def test_flags_word_problems_across_units_and_languages(spark):
    original_values = dict(A="Tom", B="Ann", x=12, y=5, z=3, u="km")
    items = [
        (n, problem.format(**original_values))
        for n, problem in enumerate(WORD_PROBLEM_TEMPLATES)
    ]
    leaks = [
        (n, problem.format(A="Mary Lou", B="Øystein", x="1,250", y="7.5", z=40, u=unit))
        for n, problem in enumerate(WORD_PROBLEM_TEMPLATES)
        for unit in ("miles", "marbles", "Meilen", "kilómetros")
    ]
    clean_texts = [
        "Tom has 12 km and Ann has 5 km to go before the hut, where soup is served until dusk.",
        "Tom, 12 km; Ann, 5 km; Bob, 3 km; Sue, 4 km; Kim, 9 km; Lee, 7 km; Max, 8 km.",
        "Lee scored 12 points on Monday, and the team has 5 games and 3 weeks left. Who is next?",
    ]
    texts = [
        f"{make_text(30, 1)}. {text} {make_text(30, 2)}"
        for text in [t for _, t in leaks] + clean_texts
    ]
    assert (
        collect_contamination_flags(spark, texts, items)
        == [(n, True) for n, _ in leaks] + [(None, False)] * 3
    )


def test_flags_partial_and_edited_copies_but_not_shared_instructions(
    spark, as_if_large
):
    instruction = make_text(15, 999)
    items = [(n, f"{instruction} {make_text(60, n)}") for n in range(40)]
    words = items[3][1].split()
    texts = [
        " ".join(words[:25]),
        " ".join([*words[20:35], "inserted", *words[35:50]]),
        " ".join(words[:24]),
        *(f"{instruction} {make_text(60, n)}" for n in range(100, 140)),
    ]
    assert (
        collect_contamination_flags(spark, texts, items)
        == [(3, False), (3, False)] + [(None, False)] * 41
    )


def test_short_items_must_match_word_for_word(spark):
    items = [(1, "What is the capital of Atlantis?"), (2, "Yes."), (3, None), (4, "")]
    texts = [
        "so what is the capital of atlantis",
        "What is the capital of Narnia? Yes.",
    ]
    assert collect_contamination_flags(spark, texts, items) == [
        (1, False),
        (None, False),
    ]


def test_deduplicates_benchmark_items_by_template(spark):
    items = [(n, ORIGINAL_QUESTION.replace("10", str(n))) for n in range(20, 60)] + [
        (None, ORIGINAL_QUESTION)
    ] * 2
    leaks_df = find_leaks(
        make_documents(spark, [ORIGINAL_QUESTION]), make_benchmark(spark, items)
    )
    assert leaks_df.select("item_id", "coverage").collect() == [(20, 1.0)]


def test_edge_case_rows_are_flagged_by_their_own_text(spark):
    benchmark_df = make_benchmark(
        spark, [(None, make_text(80, 5)), (2, make_text(70, 7)), (3, make_text(75, 8))]
    )
    rows = flag_contaminated(
        with_conflicting_columns(make_documents(spark, make_edge_case_texts())),
        benchmark_df,
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_texts()
    )
    match_counts = Counter(
        (row.doc_id, row.item_id) for row in rows if row.contaminated
    )
    assert match_counts == {(5, None): 2, (6, 2): 1, (None, 3): 1}


def test_flags_sample_leaks_but_not_clean_documents(spark, medium_dir):
    def extract_ngrams(text):
        words = text.lower().replace(",", "").replace(".", "").split()
        return set(zip(*(words[start:] for start in range(7))))

    items = [row.text for row in read_table(spark, medium_dir, "benchmark").collect()]
    item_ngrams = set().union(*map(extract_ngrams, items))
    docs = read_table(spark, medium_dir, "documents").collect()
    leaks_df = benchmark_leaks(spark, medium_dir).where("contaminated")
    flagged_ids = {row.doc_id for row in leaks_df.collect()}
    exact_match_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    assert (
        set()
        < exact_match_ids
        <= flagged_ids
        <= {doc.doc_id for doc in docs if extract_ngrams(doc.text) & item_ngrams}
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert collect_contamination_flags(spark, [], [(1, ORIGINAL_QUESTION)]) == []
    assert collect_contamination_flags(spark, [ORIGINAL_QUESTION], []) == [
        (None, False)
    ]
