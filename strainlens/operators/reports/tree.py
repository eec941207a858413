"""Reconstruct a report's taxonomy tree from line indentation and compute metrics over the hierarchy."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strainlens.conventions import TARGET_DATABASE
from strainlens.functions.batches import append_columns
from strainlens.functions.text import trim_whitespace
from strainlens.operators.relational import (
    add_columns,
    prepare_lookup,
    summarise,
    drop_null_keys,
)
from strainlens.operators.reports.loaded import (
    REPORT_KEY,
    IS_USABLE,
    filter_to_chosen_reports,
)

# Reports are processed in blocks of 128 line numbers.
_BLOCK_ID_EXPR = "shiftright(line_no, 7)"
_BLOCK_KEY = [*REPORT_KEY, "block"]


def _extend_ancestor_path(ancestor_path: str, branch: str) -> str:
    """Build an expression that appends ``branch``, an array of increasingly indented lines, to ``ancestor_path``.

    Path elements indented at least as much as the branch's first line are dropped first.
    """
    return f"concat(filter({ancestor_path}, above -> above.indent < {branch}[0].indent), {branch})"


def _accumulate_ancestor_paths(steps: str, branch: str, initial_path: str) -> str:
    """Build an array expression of ``initial_path`` followed by the ancestor path after each ``step`` in ``steps``."""
    next_path = _extend_ancestor_path("element_at(trails, -1)", branch)
    return f"aggregate({steps}, array({initial_path}), (trails, step) -> concat(trails, array({next_path})))"


def with_ancestor_paths(report_lines: DataFrame, *columns: str) -> DataFrame:
    """Return one row per distinct usable line, with the path from the root to the line itself in ``trail``.

    Each element has ``line_no`` and ``columns``, which may include the trimmed name ``taxon``. A line's
    parent is the nearest earlier line with less indentation. Reports are processed in blocks to support
    any length: each block depends only on the ancestor path of the last line before it.
    """
    lines = add_columns(
        report_lines.filter(IS_USABLE),
        block=_BLOCK_ID_EXPR,
        indent="length(taxonomy) - length(ltrim(taxonomy))",
        taxon=trim_whitespace("taxonomy"),
    )
    blocks = summarise(
        drop_null_keys(lines, _BLOCK_KEY),
        _BLOCK_KEY,
        f"sort_array(collect_set(struct({', '.join(['line_no', 'indent', *columns])}))) AS lines",
    )
    ancestor_paths = _accumulate_ancestor_paths(
        "lines", "array(step)", "coalesce(opening, slice(lines, 1, 0))"
    )
    long_reports = (
        report_lines.filter(f"{_BLOCK_ID_EXPR} != 0").select(REPORT_KEY).distinct()
    )
    joined = blocks.join(
        _compute_block_start_paths(blocks.join(long_reports, REPORT_KEY)),
        _BLOCK_KEY,
        "left",
    )
    return joined.selectExpr(
        *REPORT_KEY, f"explode(slice({ancestor_paths}, 2, size(lines))) AS trail"
    )


def _compute_block_start_paths(blocks: DataFrame) -> DataFrame:
    """Compute the ancestor path of the last line before each block. Only block end paths are collected per report."""
    end_path = f"aggregate(lines, slice(lines, 1, 0), (trail, line) -> {_extend_ancestor_path('trail', 'array(line)')})"
    reports = summarise(
        add_columns(blocks, ending=end_path),
        REPORT_KEY,
        "sort_array(collect_list(struct(block, ending))) AS blocks",
    )
    start_paths = _accumulate_ancestor_paths(
        "blocks", "step.ending", "slice(blocks[0].ending, 1, 0)"
    )
    return reports.selectExpr(
        *REPORT_KEY,
        f"inline(arrays_zip(blocks.block, {start_paths})) AS (block, opening)",
    )


def build_report_trees(report_lines: DataFrame) -> DataFrame:
    """Return every usable report line with its parent line, depth and lineage of taxon names."""
    return with_ancestor_paths(report_lines, "taxon").selectExpr(
        "path",
        "element_at(trail, -1).line_no AS line_no",
        "sample_id",
        "db",
        "try_element_at(trail, -2).line_no AS parent_line_no",
        "size(trail) - 1 AS depth",
        "array_join(trail.taxon, '|') AS lineage",
    )


def find_inconsistent_clades(report_lines: DataFrame) -> DataFrame:
    """Return lines whose clade count differs from their direct reads plus their children's clade counts."""
    lines = add_columns(
        with_ancestor_paths(report_lines, "clade_fragment", "taxon_fragment"),
        own="element_at(trail, -1)",
    )
    # Emit each line under its own key and its parent's, so one aggregation replaces a self-join.
    contributions = lines.selectExpr(
        "path",
        """stack(2, own.line_no, own.clade_fragment, own.taxon_fragment,
                    try_element_at(trail, -2).line_no, NULL, own.clade_fragment) AS (line_no, stated, part)""",
    )
    clade_totals = summarise(
        contributions,
        ["path", "line_no"],
        "max(stated) AS stated",
        "sum(part) AS expected",
        "count(*) - 1 AS children",
    )
    mismatches = prepare_lookup(clade_totals.filter("stated != expected"))
    mismatch_details = report_lines.join(mismatches, ["path", "line_no"]).selectExpr(
        "path",
        "line_no",
        "sample_id",
        "db",
        f"{trim_whitespace('taxonomy')} AS taxon",
        "clade_fragment",
        "expected",
        "children",
        "clade_fragment - expected AS difference",
    )
    return mismatch_details.distinct()


def redistribute_to_species(report_lines: DataFrame, iterations: int = 20) -> DataFrame:
    """Estimate the reads of each target species, including its share of reads assigned to higher ranks.

    In every iteration each ancestor's direct reads are divided among its descendant species in proportion
    to their current estimates. A sample's species, bounded in number by the taxonomy, are collected into
    one row, so iterations are vectorised over a whole batch of samples with no shuffle between them.
    """
    target_lines = report_lines.filter(f"db = '{TARGET_DATABASE}'")
    lines = with_ancestor_paths(
        filter_to_chosen_reports(target_lines, target_lines),
        "rank_code",
        "taxon",
        "clade_fragment",
        "taxon_fragment",
    )
    species = add_columns(
        lines,
        own="element_at(trail, -1)",
        donors="""transform(filter(trail, t -> t.rank_code != 'S' AND t.taxon_fragment > 0),
                            t -> struct(t.line_no AS line_no, t.taxon_fragment AS reads))""",
    ).filter(
        "own.clade_fragment > 0 AND array_position(trail.rank_code, 'S') = size(trail)"
    )
    samples = summarise(
        species,
        ["sample_id"],
        "collect_list(struct(own.line_no, own.taxon, own.clade_fragment, donors)) AS species",
    )
    return samples.mapInArrow(
        lambda batches: (_redistribute_batch(batch, iterations) for batch in batches),
        "sample_id string, line_no int, taxon string, clade_fragment bigint, estimated_reads double, share double",
    )


def _redistribute_batch(samples: pa.RecordBatch, iterations: int) -> pa.RecordBatch:
    species = samples["species"].flatten()
    sample_idx = pc.list_parent_indices(samples["species"]).to_numpy()
    ancestors = species.field("donors").flatten()
    species_idx = pc.list_parent_indices(species.field("donors")).to_numpy()
    _, ancestor_idx = np.unique(
        (sample_idx[species_idx] << 32) + ancestors.field("line_no").to_numpy(),
        return_inverse=True,
    )
    ancestor_reads = ancestors.field("reads").to_numpy()
    estimates = clade_reads = species.field("clade_fragment").to_numpy().astype(float)
    for _ in range(iterations):
        weights = estimates[species_idx]
        estimates = clade_reads + np.bincount(
            species_idx,
            ancestor_reads * weights / np.bincount(ancestor_idx, weights)[ancestor_idx],
            len(clade_reads),
        )
    return append_columns(
        samples.select(["sample_id"]).take(sample_idx),
        **{
            name: species.field(name) for name in ("line_no", "taxon", "clade_fragment")
        },
        estimated_reads=estimates,
        share=estimates / np.bincount(sample_idx, estimates)[sample_idx],
    )
