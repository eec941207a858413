"""Test list ranking and the prefix trie against Python reference implementations. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from itertools import accumulate

import pytest

from strainlens.llm import list_ranking
from strainlens.llm.conversation_trie import number_turns, build_prefix_trie
from strainlens.llm.digests import compute_member_digests
from strainlens.llm.tables import SCHEMAS
from tests.llm.corpora import add_conflicting_columns
from tests.support import create_df, sort_rows, collect_dicts, collect_sorted_tuples

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved",
)


def conversations(rows):
    df = add_conflicting_columns(
        create_df(SCHEMAS["conversations"], rows).repartition(3)
    )
    return df.selectExpr("*", "'x' AS depth", "'x' AS weight", "'x' AS is_tied")


def build_conversation_paths(rows) -> dict[int, tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is not None, turn, role or "", text or ""))
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }


def compute_expected_nodes(paths: dict[int, tuple]) -> list[tuple]:
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            children[path[:depth]].update(path[depth : depth + 1])
    nodes = []
    for prefix, ids in members.items():
        subtree = [other for other in members if other[: len(prefix)] == prefix]
        num_leaves = sum(not children[other] for other in subtree)
        saved_bytes = sum(
            (len(members[other]) - 1) * len(other[-1][1].encode())
            for other in subtree
            if other
        )
        parent_conv_id = min(members[prefix[:-1]]) if prefix else None
        nodes.append(
            (
                min(ids),
                len(prefix),
                parent_conv_id,
                len(ids),
                len(children[prefix]),
                num_leaves,
                saved_bytes,
            )
        )
    return sort_rows(nodes)


def make_edge_case_rows():
    rng = random.Random(5)
    texts = [None, "", "hi", "größer 😀", "z" * 50_000]
    rows = [
        (
            conv_id,
            rng.choice([None, turn, turn, 0, -3]),
            rng.choice([None, "user"]),
            rng.choice(texts),
        )
        for conv_id in range(-20, 130)
        for turn in range(rng.randint(1, 5))
    ]
    return [*rows, *rows[::40], (200, 0, "ab", "c"), (201, 0, "a", "bc")]


def test_ranks_shuffled_list_with_decreasing_level_sizes(spark, monkeypatch):
    rng = random.Random(1)
    level_sizes = []
    original_in_runs = list_ranking._in_runs
    order = rng.sample(range(-(10**6), 10**6), 600)
    weights = [rng.randint(-5, 9) for _ in range(600)]
    rows = zip(order, [*order[1:], None], weights, order, strict=True)
    items_df = create_df(
        "item bigint, successor bigint, weight bigint, neighbourhood bigint", rows
    )
    monkeypatch.setattr(
        list_ranking,
        "_in_runs",
        lambda *args: level_sizes.append(args[0].count()) or original_in_runs(*args),
    )
    ranked_df = list_ranking.exclusive_prefix_sums(
        items_df.selectExpr("*", "1 AS one"), 600, ["one", "weight"], block_items=60
    )
    assert collect_sorted_tuples(ranked_df) == sort_rows(
        zip(order, range(600), accumulate(weights, initial=0), strict=False)
    )
    assert len(level_sizes) > 3 and sum(level_sizes) < 4 * 600 and level_sizes[-1] <= 60


@pytest.mark.parametrize("plans", ["spark", "cluster_plans"])
def test_trie_nodes_match_reference_implementation(spark, request, plans):
    request.getfixturevalue(plans)
    turns_df = number_turns(
        conversations([*make_edge_case_rows(), (None, 0, "user", "no id")])
    )
    trie = build_prefix_trie(turns_df, create_df("conv_id bigint", [(-99,), (3,)]))
    paths = build_conversation_paths(make_edge_case_rows()) | {-99: ()}
    nodes = collect_dicts(trie.nodes)
    assert sort_rows(
        tuple(node[name] for name in NODE_COLUMNS) for node in nodes
    ) == compute_expected_nodes(paths)

    prefixes = {
        node["prefix_id"]: paths[node["conv_id"]][: node["depth"]] for node in nodes
    }
    assert {
        conv_id: prefixes[prefix_id]
        for conv_id, prefix_id in collect_sorted_tuples(trie.endings)
    } == paths
    for root in nodes:
        subtree_ids = {
            node["prefix_id"]
            for node in nodes
            if root["entered_at"] <= node["entered_at"] < root["left_at"]
        }
        assert subtree_ids == {
            key
            for key, path in prefixes.items()
            if path[: root["depth"]] == prefixes[root["prefix_id"]]
        }


def test_long_conversations_share_prefix_across_tasks(spark):
    rows = [
        (conv_id, turn, "user", "abc")
        for conv_id, num_turns in ((1, 2500), (2, 2048))
        for turn in range(num_turns)
    ]
    nodes_df = build_prefix_trie(
        number_turns(conversations([*rows, (2, 9999, "user", "bye")]))
    ).nodes
    shared_nodes = [
        (1, d, 1 if d else None, 2, 1 + (d == 2048), 2, 3 * (2049 - max(d, 1)))
        for d in range(2049)
    ]
    unshared_nodes = [
        (1, depth, 1, 1, int(depth < 2500), 1, 0) for depth in range(2049, 2501)
    ]
    assert collect_sorted_tuples(nodes_df, *NODE_COLUMNS) == sort_rows(
        [*shared_nodes, *unshared_nodes, (2, 2049, 1, 1, 0, 1, 0)]
    )


def test_empty_input_produces_empty_trie(spark):
    trie = build_prefix_trie(number_turns(conversations([])))
    assert (
        trie.nodes.isEmpty()
        and compute_member_digests(trie.endings, "prefix_id", "conv_id").isEmpty()
    )


def test_member_digest_hashes_large_group_in_numeric_order(spark):
    groups = {"many": range(-3_000_000, 9_000_000, 4999), "one": [7]}
    members_df = create_df(
        "key string, id bigint",
        [(key, member) for key, members in groups.items() for member in members],
    )
    expected = {
        key: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        for key, ids in groups.items()
    }
    assert (
        dict(compute_member_digests(members_df.repartition(5), "key", "id").collect())
        == expected
    )
