"""Prefix sums over a distributed linked list, computed by recursive list contraction.

Items are partitioned into blocks of bounded size. Within a block, pointer jumping ranks every run of consecutive
items, and each run is contracted to one item of a shorter list. Once that list is ranked, a join adds each run's
sums to its items. After the first level, an item's block is chosen by the larger of its own hash and its
successor's. This removes about a third of the items regardless of their order, so the total work is linear.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strainlens.operators.relational import add_columns
from strainlens.workspace import checkpoint_with_aggregates, staged, get_partition_count


def exclusive_prefix_sums(
    items: DataFrame, count: int, weights: Sequence[str], block_items: int = 1 << 17
) -> DataFrame:
    """Return each ``item`` with each of ``weights`` summed over the preceding items. A weight of 1 gives its rank.

    ``items`` has about ``count`` rows forming a single linked list, with integer columns ``item``, ``successor``
    (null at the tail), the weights and ``neighbourhood``. ``neighbourhood`` is a locality hint: items sharing a
    value start in the same block, so each value must cover few items. It only affects how fast the list contracts.
    """
    num_blocks = max(ceil(count / block_items), get_partition_count(items.sparkSession))
    block_hash, levels = "xxhash64(neighbourhood)", []
    while True:
        contracted, (num_runs,) = checkpoint_with_aggregates(
            _in_runs(
                add_columns(items, block=f"pmod({block_hash}, {num_blocks})"), weights
            ),
            "count_if(ends_run)",
            save=staged,
        )
        levels.append(contracted)
        if num_runs <= 1 or num_blocks == 1:
            break
        run_totals = (f"{name} + own_{name} AS {name}" for name in weights)
        items = contracted.filter("ends_run").selectExpr(
            "run AS item", "successor", *run_totals
        )
        num_blocks = ceil(num_runs / block_items)
        block_hash = f"greatest(xxhash64({len(levels)}, item), xxhash64({len(levels)}, successor))"

    ranked = levels.pop().select("item", *weights)
    while levels:
        run_prefix_sums = ranked.toDF("run", *(f"run_{name}" for name in weights))
        ranked = (
            levels.pop()
            .join(run_prefix_sums, "run")
            .selectExpr("item", *(f"{w} + run_{w} AS {w}" for w in weights))
        )
        ranked = staged(ranked) if levels else ranked
    return ranked


def _in_runs(items: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Label each item with the head of its ``run``, its prefix sums within the run, and its weights as ``own_*``."""

    def contract_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("item")
        ids = block["item"].to_numpy()
        successors = block["successor"].fill_null(0).to_numpy()
        successor_indices = np.minimum(np.searchsorted(ids, successors), len(ids) - 1)
        linked_indices = np.flatnonzero(
            (ids[successor_indices] == successors)
            & block["successor"].is_valid().to_numpy()
        )
        item_weights = np.column_stack([block[name].to_numpy() for name in weights])
        predecessors = np.arange(len(ids))
        prefix_sums = np.zeros_like(item_weights)
        ends_run = np.ones(len(ids), bool)
        (
            predecessors[successor_indices[linked_indices]],
            prefix_sums[successor_indices[linked_indices]],
            ends_run[linked_indices],
        ) = (linked_indices, item_weights[linked_indices], False)
        for _ in range(len(ids).bit_length()):
            if (predecessors == predecessors[predecessors]).all():
                break
            prefix_sums = prefix_sums + prefix_sums[predecessors]
            predecessors = predecessors[predecessors]
        return pa.table(
            [
                ids,
                block["successor"],
                ids[predecessors],
                *prefix_sums.T,
                *item_weights.T,
                ends_run,
            ],
            [*bigint_columns, "ends_run"],
        )

    bigint_columns = [
        "item",
        "successor",
        "run",
        *weights,
        *(f"own_{name}" for name in weights),
    ]
    schema = ", ".join(
        [*(f"{name} bigint" for name in bigint_columns), "ends_run boolean"]
    )
    cast_exprs = (
        f"bigint({name}) AS {name}" for name in ("item", "successor", *weights)
    )
    return (
        items.selectExpr("block", *cast_exprs)
        .groupBy("block")
        .applyInArrow(contract_block, schema)
    )
