"""Tests comparing skew-resistant operators with brute-force results on inputs with a hot key."""

import fnmatch
import glob
import random
import statistics
from collections import defaultdict

import pytest

from strainlens.operators import relational
from strainlens.operators.components import component_roots
from strainlens.operators.masks import match_files_by_mask
from strainlens.operators.medians import compute_medians
from strainlens.operators.ordering import sort_with_slots, add_row_numbers
from strainlens.operators.reports.tree import build_report_trees
from tests.support import assert_same_rows, create_df, sort_rows, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("cluster_plans")


def make_skewed_rows(values):
    rng = random.Random(5)
    return [(rng.choice(["hot"] * 12 + list("abcd")), value) for value in values]


def group_by_key(rows):
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    return groups


def test_row_numbers_start_at_one_per_group():
    rows = make_skewed_rows(random.Random(1).sample(range(10_000), 2000))
    expected = [
        (key, value, n)
        for key, values in group_by_key(rows).items()
        for n, value in enumerate(sorted(values), 1)
    ]
    assert collect_sorted_tuples(
        add_row_numbers(
            create_df("key string, value int", rows), ["key"], ["value"], "n"
        )
    ) == sort_rows(expected)


def test_sort_spreads_hot_key_across_partitions():
    sorted_df = sort_with_slots(
        create_df("key string, value int", make_skewed_rows(range(4000))),
        ["key", "value"],
    )
    partition_sizes_df = (
        sorted_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 1000


def test_medians_are_exact():
    rng = random.Random(2)
    values = [
        rng.choice([rng.gauss(0, 1), rng.gauss(5e6, 1), 0.0, 7.0, None])
        for _ in range(1500)
    ]
    rows = [
        *make_skewed_rows(values),
        ("one", -3.0),
        ("far", -1e12),
        ("far", 1e15),
        ("near", 1.0),
        ("near", 1.00001),
        ("no", None),
    ]
    expected = [
        (key, statistics.median(group)) for key, group in group_by_key(rows).items()
    ]
    assert_same_rows(
        collect_sorted_tuples(
            compute_medians(
                create_df("key string, x double", rows), ["key"], "x", "median"
            )
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("prefix", "suffix"), [("*", "*.fna"), ("", ".f?"), ("a_*", "*"), (".", "*")]
)
def test_mask_join_matches_shell_glob_semantics(prefix, suffix):
    rng = random.Random(4)
    ids = {"".join(rng.choices("ab.*%_", k=rng.randrange(4))) for _ in range(40)}
    names = {
        "".join(rng.choices("ab.*%_", k=rng.randrange(6))) + rng.choice([".fna", ".fa"])
        for _ in range(300)
    }
    expected = [
        (lookup_id, f"/a/{name}")
        for lookup_id in ids
        for name in fnmatch.filter(names, prefix + glob.escape(lookup_id) + suffix)
        if prefix == "." or not name.startswith(".")
    ]
    files_df = create_df("path string", [(f"/a/{name}",) for name in names])
    assert collect_sorted_tuples(
        match_files_by_mask(create_df("id string", zip(ids)), files_df, prefix, suffix)
    ) == sort_rows(expected)


def test_connected_components_handle_long_chains_and_hubs():
    chain = random.Random(6).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 150)),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 150), 199]),
        (302, 301),
    ]
    assert collect_sorted_tuples(
        component_roots(create_df("a int, b int", edges))
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("letters", "join"), [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_size_threshold(spark, capsys, letters, join):
    spark.conf.set(relational.BROADCAST_SETTING, "50000")
    nested_df = spark.range(100).selectExpr(
        "id", f"array(struct(array(repeat('x', {letters}), NULL))) AS content"
    )
    spark.range(5).join(relational.prepare_lookup(nested_df), "id").explain()
    assert join in capsys.readouterr().out


def test_long_report_lineage_is_resolved_across_blocks():
    rng, rows, expected, lineage_stack = random.Random(7), [], [], []
    for line_no in sorted(rng.sample(range(-300, 40_000), 20_000)):
        indent = rng.choice([0, 1, 2]) if rng.random() < 0.002 else rng.randrange(3, 12)
        rows += [
            ("R_1", "16S", "/long", line_no, 1, 1, "S", f"{' ' * indent}t{line_no}")
        ] * rng.choice([1, 2])
        lineage_stack = [
            *(node for node in lineage_stack if node[0] < indent),
            (indent, f"t{line_no}"),
        ]
        expected.append((line_no, "|".join(name for _, name in lineage_stack)))
    schema = """sample_id string, db string, path string, line_no int, clade_fragment bigint, taxon_fragment bigint,
                rank_code string, taxonomy string"""
    assert collect_sorted_tuples(
        build_report_trees(create_df(schema, rows)), "line_no", "lineage"
    ) == sort_rows(expected)
