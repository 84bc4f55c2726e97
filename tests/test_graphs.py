"""Test graph and overlap operators against brute force, with long chains and high-degree members."""

import random
from collections import defaultdict

import pytest

from sharetrack.operators.graph import (
    connected_components,
    resolve_chains,
    find_nearest_sources,
)
from sharetrack.operators.overlap import summarise_overlaps
from sharetrack.session import checkpoint
from tests.comparison import assert_same_rows


def make_checkpointed_df(spark, rows, schema):
    return checkpoint(spark.createDataFrame(sorted(rows), schema))


def make_random_memberships(seed, n_groups, n_members, n_rows):
    rng = random.Random(seed)
    return {(rng.randrange(n_groups), rng.randrange(n_members)) for _ in range(n_rows)}


def make_shuffled_chain(length):
    groups = random.Random(0).sample(range(1000, 1000 + length), length)
    return groups, {
        (group, 1000 + i + offset)
        for i, group in enumerate(groups)
        for offset in (0, 1)
    }


def members_by_group(memberships):
    members = defaultdict(set)
    for group, member in memberships:
        members[group].add(member)
    return members


def shortest_path_lengths(source, members):
    hops, queue = {source: 0}, [source]
    for group in queue:
        for other in members:
            if other not in hops and members[group] & members[other]:
                hops[other] = hops[group] + 1
                queue.append(other)
    return hops


def test_connected_components_on_long_chain_hub_and_sparse_graph(spark):
    hub = {(group, 500) for group in range(500, 600)}
    memberships = (
        make_shuffled_chain(120)[1] | hub | make_random_memberships(1, 80, 80, 90)
    )
    members = members_by_group(memberships)
    result_df = connected_components(
        make_checkpointed_df(spark, memberships, "g int, m int"), "g", "m", "smallest"
    )
    assert dict(result_df.collect()) == {
        group: min(shortest_path_lengths(group, members)) for group in members
    }


def test_nearest_source_minimises_hops_and_breaks_ties_by_smallest_id(spark):
    chain, chain_memberships = make_shuffled_chain(13)
    memberships = make_random_memberships(2, 40, 40, 70) | chain_memberships
    members = members_by_group(memberships)
    sources = [*sorted(members)[:4], chain[0], chain[-1]]
    distances = {source: shortest_path_lengths(source, members) for source in sources}
    expected = [
        (
            group,
            *min(
                (hops[group], source)
                for source, hops in distances.items()
                if group in hops
            ),
        )
        for group in set().union(*distances.values())
    ]
    result_df = find_nearest_sources(
        make_checkpointed_df(spark, memberships, "g int, m int"),
        make_checkpointed_df(spark, zip(sources), "g int"),
        "g",
        "m",
    )
    assert_same_rows(result_df.select("g", "n_hops", "source").collect(), expected)


def test_chains_resolve_to_terminal_nodes(spark):
    edges_df = make_checkpointed_df(
        spark, [*((n, n + 1) for n in range(33)), (50, 31), (60, None)], "a int, b int"
    )
    expected = [*((n, 33, 33 - n) for n in range(33)), (50, 33, 3)]
    assert_same_rows(resolve_chains(edges_df, "a", "b").collect(), expected)


def test_resolve_chains_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        resolve_chains(
            make_checkpointed_df(spark, [(1, 2), (2, 1)], "a int, b int"), "a", "b"
        )


@pytest.mark.parametrize("busy_above", [0, 4, 1000])
def test_overlaps_are_exact_for_any_skew_threshold(spark, busy_above):
    groups = make_random_memberships(3, 30, 25, 70) | {
        (group, 99) for group in range(20)
    }
    partners = make_random_memberships(4, 30, 25, 70) | {
        (partner, 99) for partner in range(10, 30)
    }
    expected = []
    for group, members in members_by_group(groups).items():
        overlaps = [
            (-len(members & m), p)
            for p, m in members_by_group(partners).items()
            if members & m
        ]
        if overlaps:
            expected.append((group, len(overlaps), min(overlaps)[1], -min(overlaps)[0]))
    result_df = summarise_overlaps(
        make_checkpointed_df(spark, groups, "group int, member int"),
        make_checkpointed_df(spark, partners, "partner int, member int"),
        busy_above,
    )
    assert_same_rows(result_df.collect(), expected)


def test_avoids_pair_explosion_with_many_hot_keys_and_one_member_in_all_groups(spark):
    # Even the 40,000 distinct member sets would produce 1.6 billion pairs via the shared member.
    n_groups = 120_000
    groups_df = checkpoint(
        spark.range(n_groups).selectExpr(
            "id AS `group`", "explode(array(-1, id div 3)) AS member"
        )
    )
    result_df = summarise_overlaps(
        groups_df, groups_df.toDF("partner", "member"), busy_above=2
    )
    matches_expected = (
        f"n_partners = {n_groups} AND partner = `group` div 3 * 3 AND n_shared = 2"
    )
    assert result_df.where(matches_expected).count() == n_groups
