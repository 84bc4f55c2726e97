"""Test that shards are balanced and cut far fewer edges than random assignment would."""

from collections import Counter, defaultdict
from random import Random

from pyspark.sql import functions as F

from sharetrack.llm.queries import shard_assignments
from sharetrack.llm.sharding import assign_shards, allocate_quotas, write_shards
from tests.llm.corpus import (
    make_documents,
    make_edge_case_texts,
    with_conflicting_columns,
)


def assert_balanced_and_contiguous(rows, n_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    sizes = list(map(len, slots))
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert slots == [list(range(size)) for size in sizes]


def collect_shards_by(rows, *key_columns):
    shards_by_key = defaultdict(set)
    for row in rows:
        shards_by_key[tuple(row[column] for column in key_columns)].add(row.shard)
    return shards_by_key


def test_quotas_allow_swaps_and_reuse_freed_capacity():
    quotas, free_capacities = allocate_quotas(
        {(0, 1): 5, (1, 0): 2, (1, 2): 9}, [0, 0, 2]
    )
    assert quotas == {(0, 1): 4, (1, 0): 2, (1, 2): 2} and free_capacities == [2, 0, 0]
    quotas, free_capacities = allocate_quotas(
        {(0, 1): 5, (1, 2): 3, (2, 0): 4}, [0, 0, 0]
    )
    assert set(quotas.values()) == {3} and free_capacities == [0, 0, 0]


def test_communities_are_found_when_every_shard_is_full(spark):
    rng = Random(0)
    edge_ids_by_doc = defaultdict(list)
    edges = [
        (n, n // 100 * 100 + rng.randrange(100)) for n in range(400) for _ in range(6)
    ]
    for edge_id, edge in enumerate(edges):
        for doc_id in edge:
            edge_ids_by_doc[doc_id].append(edge_id)
    docs_df = spark.createDataFrame(
        list(edge_ids_by_doc.items()), "doc_id long, links array<long>"
    )
    rows = assign_shards(docs_df, F.col("links"), n_shards=4, max_passes=8).collect()
    assert_balanced_and_contiguous(rows, 4)
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.25 * len(edges)


def test_only_oversized_group_is_split_across_shards(spark, as_if_large):
    texts = (
        ["hot"] * 130
        + [f"group {n // 3}" for n in range(90)]
        + list(map(str, range(181)))
    )
    rows = assign_shards(
        make_documents(spark, texts), F.array("text"), n_shards=4
    ).collect()
    assert_balanced_and_contiguous(rows, 4)
    split_groups = [
        text
        for (text,), shards in collect_shards_by(rows, "text").items()
        if len(shards) > 1
    ]
    assert split_groups == ["hot"]


def test_edge_case_rows_get_same_slots_regardless_of_input_partitioning(
    spark, tmp_path
):
    docs_df = with_conflicting_columns(make_documents(spark, make_edge_case_texts()))
    sharded_df = assign_shards(docs_df, F.array(F.md5("text")), n_shards=3)
    write_shards(sharded_df, f"{tmp_path}/shards")
    rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert_balanced_and_contiguous(rows, 3)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_texts()
    )
    resharded_df = assign_shards(
        docs_df.coalesce(1).orderBy("text"), F.array(F.md5("text")), n_shards=3
    )
    columns = ["doc_id", "text", "shard", "slot"]
    assert set(resharded_df.select(columns).collect()) == set(
        sharded_df.select(columns).collect()
    )


def test_duplicate_sample_texts_share_a_shard(spark, medium_dir):
    rows = shard_assignments(spark, medium_dir).collect()
    assert_balanced_and_contiguous(rows, 16)
    groups = collect_shards_by(rows, "size", "text_crc32")
    assert len(groups) < len(rows) and all(
        len(shards) == 1 for shards in groups.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, []), F.array("text")).collect() == []
