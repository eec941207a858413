"""Build a trie of conversation prefixes and compute the savings from prefix sharing in each subtree.

A prefix is identified by a 128-bit hash, so nodes come from one aggregation and no text is shuffled. Subtree
statistics use an Euler tour (Tarjan and Vishkin, SIAM J. Comput. 1985): every node has an entry arc and an
exit arc, and its subtree lies between the two, so a subtree sum is the difference of two prefix sums.
The number of steps does not depend on the depth of the trie.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from strainlens.llm.frames import stage_lookup_table
from strainlens.llm.hot_keys import skew_join_summaries
from strainlens.llm.list_ranking import exclusive_prefix_sums
from strainlens.operators.ordering import sort_with_slots, slots_to_row_numbers
from strainlens.operators.relational import add_columns, summarise, union_all
from strainlens.workspace import checkpoint_with_aggregates, staged

_HASH_HALVES = ("high", "low")
_PARENT_HASH_COLUMNS = [f"parent_{half}" for half in _HASH_HALVES]
_XOR_AGGREGATES = [f"bit_xor({half}) AS {half}" for half in _HASH_HALVES]
_PREFIX_ID_EXPR = (
    "concat(lpad(hex(high), 16, '0'), lpad(hex(low), 16, '0')) AS prefix_id"
)

# Maximum number of consecutive turns from one conversation that a task needs at once.
_TURNS_PER_CHUNK = 1024


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of conversations. ``nodes`` has one row per distinct prefix of turns, including the empty prefix:

    - ``prefix_id``, which is stable across corpora, and ``depth``, the number of turns in the prefix;
    - ``conv_id``, the smallest ID of the ``n_convs`` conversations with this prefix, used to look up its turns;
    - ``parent_conv_id``, null for the root, and ``n_children``;
    - subtree totals, including the node: ``n_leaves``, and ``saved``, the weight saved by deduplicating turns;
    - ``entered_at`` and ``left_at``, its Euler tour positions, which enclose exactly those of its descendants.

    ``endings`` maps each ``conv_id`` to the ``prefix_id`` of the full conversation.
    """

    nodes: DataFrame
    endings: DataFrame


def number_turns(
    conversations: DataFrame, weight_expr: str = "octet_length(text)"
) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth``, ``content`` hash of role and text, and ``weight``.

    Turns are ordered by ``turn`` (nulls first), then role and text. A null role or text becomes empty, and a null
    weight 0. Duplicate rows count as separate turns, rows with a null ``conv_id`` are dropped, and other columns are
    ignored. Text is kept for sorting only on tied turns, and very long conversations are numbered across many tasks.
    """
    turns = conversations.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn IS NOT NULL AS has_turn",
        "coalesce(bigint(turn), 0) AS turn",
        f"coalesce(bigint({weight_expr}), 0) AS weight",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    turn_keys = ["conv_id", "has_turn", "turn"]
    tied_keys = stage_lookup_table(
        summarise(turns, turn_keys, "count(*) > 1 AS is_tied").filter("is_tied")
    )
    hashed_turns = turns.join(tied_keys, turn_keys, "left").selectExpr(
        *turn_keys,
        "if(is_tied, struct(role, text, monotonically_increasing_id() AS copy), NULL) AS tie",
        "struct(xxhash64(1, role, text) AS high, xxhash64(2, role, text) AS low) AS content",
        "weight",
    )
    sorted_turns = sort_with_slots(staged(hashed_turns), [*turn_keys, "tie"]).select(
        "conv_id", "content", "weight", "slot"
    )
    return staged(slots_to_row_numbers(staged(sorted_turns), ["conv_id"], "depth"))


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build the trie from the output of ``number_turns``. With no conversations, the trie has no root node.

    ``conversations`` may supply additional ``conv_id`` values; those without turns belong only to the root.
    A node's conversations and children are never collected into a single task.
    """
    conv_ids = union_all(
        df.select("conv_id") for df in (turns, conversations) if df is not None
    ).dropna()
    root_rows = conv_ids.distinct().selectExpr(
        "conv_id", "0L AS depth", "0L AS weight", "0L AS high", "0L AS low"
    )
    turn_hashes = turns.selectExpr(
        "conv_id",
        "depth",
        "weight",
        *(f"xxhash64(depth, content.{h}) AS {h}" for h in _HASH_HALVES),
    )
    turn_hashes = staged(turn_hashes.unionByName(root_rows))
    conv_hashes = summarise(turn_hashes, ["conv_id"], *_XOR_AGGREGATES)
    return PrefixTrie(
        _add_subtree_stats(_link_nodes(_build_nodes(turn_hashes))),
        conv_hashes.selectExpr("conv_id", _PREFIX_ID_EXPR),
    )


def _build_nodes(turn_hashes: DataFrame) -> DataFrame:
    """Build one row per prefix, keyed by the XOR of its turn hashes. The parent hash excludes the last turn."""
    chunked_turns = add_columns(turn_hashes, stretch=f"depth DIV {_TURNS_PER_CHUNK}")
    chunk_totals = summarise(
        chunked_turns, ["conv_id", "stretch"], "count(*) AS turns", *_XOR_AGGREGATES
    )
    carry_hashes = chunk_totals.filter(f"turns = {_TURNS_PER_CHUNK}").selectExpr(
        *(
            f"bit_xor({half}) OVER (PARTITION BY conv_id ORDER BY stretch) AS carried_{half}"
            for half in _HASH_HALVES
        ),
        "conv_id",
        "stretch + 1 AS stretch",
    )
    running_window = (
        "OVER (PARTITION BY conv_id, stretch ORDER BY depth ROWS UNBOUNDED PRECEDING)"
    )
    prefixes = chunked_turns.join(
        carry_hashes, ["conv_id", "stretch"], "left"
    ).selectExpr(
        "conv_id",
        "depth",
        "weight",
        *(f"{half} AS last_{half}" for half in _HASH_HALVES),
        *(
            f"coalesce(carried_{half}, 0) ^ bit_xor({half}) {running_window} AS {half}"
            for half in _HASH_HALVES
        ),
    )
    parent_aggs = (
        f"min(if(depth > 0, {half} ^ last_{half}, NULL)) AS parent_{half}"
        for half in _HASH_HALVES
    )
    node_aggs = (
        "min(conv_id) AS conv_id",
        "count(*) AS n_convs",
        "min(depth) AS depth",
        "min(weight) AS weight",
    )
    return summarise(prefixes, _HASH_HALVES, *parent_aggs, *node_aggs)


def _link_nodes(nodes: DataFrame) -> DataFrame:
    """Number the nodes so that siblings are consecutive, and add each node's first child, parent and last sibling."""
    nodes = staged(
        slots_to_row_numbers(
            staged(sort_with_slots(nodes, [*_PARENT_HASH_COLUMNS, "conv_id"])),
            [],
            "node",
        )
    )
    child_stats = summarise(
        nodes,
        _PARENT_HASH_COLUMNS,
        "min(node) AS first_child",
        "count(*) AS n_children",
    )
    nodes = staged(
        nodes.join(
            child_stats.toDF(*_HASH_HALVES, "first_child", "n_children"),
            list(_HASH_HALVES),
            "left",
        )
    )
    parents = nodes.filter("n_children > 0").selectExpr(
        *(f"{half} AS parent_{half}" for half in _HASH_HALVES),
        "node AS parent",
        "conv_id AS parent_conv_id",
        "first_child + n_children - 1 AS last_sibling",
        "n_children AS group_rows",
    )
    return skew_join_summaries(
        nodes, parents, _PARENT_HASH_COLUMNS, salt="node", how="left"
    ).drop(*_PARENT_HASH_COLUMNS)


def _add_subtree_stats(linked_nodes: DataFrame) -> DataFrame:
    """Add subtree statistics via an Euler tour. Arc 2n enters node n and carries its values; arc 2n + 1 exits it."""
    nodes, (num_nodes,) = checkpoint_with_aggregates(
        linked_nodes, "count(*)", save=staged
    )
    entry_arc = "2 * node, coalesce(2 * first_child, 2 * node + 1), bigint(first_child IS NULL), (n_convs - 1) * weight"
    exit_arc = (
        "2 * node + 1, if(node < last_sibling, 2 * node + 2, 2 * parent + 1), 0L, 0L"
    )
    arcs = nodes.selectExpr(
        f"stack(2, {entry_arc}, {exit_arc}) AS (item, successor, leaves, saved)",
        "1L AS steps",
        # Nodes with the same minimum conv_id form a path, which the Euler tour mostly follows.
        f"xxhash64(conv_id, depth DIV {_TURNS_PER_CHUNK}) AS neighbourhood",
    )
    subtree_stats = summarise(
        exclusive_prefix_sums(arcs, 2 * num_nodes, ["steps", "leaves", "saved"]),
        ["item DIV 2 AS node"],
        "sum(if(item % 2 = 1, leaves, -leaves)) AS n_leaves",
        "sum(if(item % 2 = 1, saved, -saved)) AS saved",
        "min(steps) AS entered_at",
        "max(steps) AS left_at",
    )
    node_attributes = nodes.selectExpr(
        "node",
        _PREFIX_ID_EXPR,
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "coalesce(n_children, 0) AS n_children",
    )
    return node_attributes.join(subtree_stats, "node").drop("node")
