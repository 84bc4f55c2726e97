"""Test the output and edge-case handling of each corpus pipeline stage."""

import zlib

import corpus_pipeline
from sharetrack.session import checkpoint_to_parquet
from tests.llm.corpus import (
    make_documents,
    make_edge_case_texts,
    make_text,
    with_conflicting_columns,
)

BOILERPLATE_LINE = "This line stands at the foot of a good many documents."


def write_benchmark(spark, data_dir):
    benchmark_df = spark.createDataFrame(
        [(1, make_text(30, 9000))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    clean_texts = {n: make_text(150, n) for n in range(30)}
    texts = {n: f"{text}\n{BOILERPLATE_LINE}" for n, text in clean_texts.items()} | {
        -1: make_text(150, 40).replace(" ", " | "),
        -2: "too short",
        -3: f"{make_text(80, 41)} {make_text(30, 9000)} {make_text(20, 42)}",
        40: clean_texts[3].capitalize().replace(" ", "  "),
    }
    df, stage_outputs = (
        with_conflicting_columns(make_documents(spark, list(texts.items()))),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_columns, df = df.columns, checkpoint_to_parquet(
            stage(spark, df, str(tmp_path))
        )
        assert df.columns == input_columns
        stage_outputs.append({row.doc_id: row for row in df.collect()})
    assert [set(ids) - set(clean_texts) for ids in stage_outputs] == [
        {-3, 40},
        {-3, 40},
        {-3},
        set(),
    ]
    assert {n: row.text for n, row in stage_outputs[-1].items()} == clean_texts | {
        29: texts[29]
    }
    assert all(
        row.n_chars == len(row.text) and row.kept == "mine"
        for row in stage_outputs[-1].values()
    )


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    docs_df = with_conflicting_columns(
        make_documents(spark, make_edge_case_texts(), lang=None)
    )
    results = (
        stage(spark, docs_df, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    )
    counts = [checkpoint_to_parquet(result_df).count() for result_df in results]
    assert counts[:4] == [6, 14, 10, 14] and counts[4] > 14


def test_fully_filtered_corpus_produces_empty_packing_plan(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    make_documents(spark, ["too short", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_sample_training_sequences_match_packing_plan(spark, small_dir):
    plan = corpus_pipeline.run(spark, small_dir).collect()
    assert 120 < len({piece.doc_id for piece in plan}) < 190
    sequences_df = corpus_pipeline.training_sequences(spark, small_dir)
    token_ids = dict(sequences_df.select("sequence_id", "token_ids").collect())
    for piece in plan:
        ids = token_ids[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
        assert zlib.crc32(ids) == piece.ids_crc32
