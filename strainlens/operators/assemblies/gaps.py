"""Fill assembly gaps by finding a path between their flanks in the k-mer graph of the reads."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strainlens.functions.batches import append_columns
from strainlens.functions.dna import BASES
from strainlens.functions.letters import Letters, decode_bases
from strainlens.functions.packing import pack_forward_kmers
from strainlens.functions.spectra import KmerGraph, Spectrum, places_in
from strainlens.functions.text import ascii_upper, regex_fullmatch
from strainlens.operators.assemblies.polishing import apply_corrections
from strainlens.operators.lanes import map_with_lookup_tables
from strainlens.operators.reads.spectrum import holder_spectrum
from strainlens.operators.relational import add_columns, prepare_lookup
from strainlens.workspace import checkpointed

FLANK_LENGTH = 31

# Search the k-mers supported by at least four distinct reads first, as these are rarely sequencing errors.
_COVERAGE_THRESHOLDS = (4, 2)

# Breaks ties between equal-length paths in favour of higher coverage, without outweighing a single step.
_TIE_BREAK = 1e-7


def find_gaps(contigs: DataFrame) -> DataFrame:
    """Return the ``gap_start``, ``gap_length`` and upper-cased flanks of each run of N (case-insensitive)."""
    boundary_pattern = "(?<=[Nn])(?=[^Nn])|(?<=[^Nn])(?=[Nn])"
    gapped_contigs = contigs.filter("contains(bases, 'N') OR contains(bases, 'n')")
    runs = gapped_contigs.selectExpr(
        "sample_id",
        "contig_id",
        f"posexplode(split(bases, '{boundary_pattern}')) AS (run_no, run)",
    )
    run_ends = add_columns(
        runs,
        size="length(run)",
        head=f"left(run, {FLANK_LENGTH})",
        tail=f"right(run, {FLANK_LENGTH})",
    ).drop("run")
    contig_window = "OVER (PARTITION BY contig_id ORDER BY run_no)"
    gaps = run_ends.selectExpr(
        "sample_id",
        "contig_id",
        f"int(sum(size) {contig_window} - size + 1) AS gap_start",
        "size AS gap_length",
        f"lag(tail) {contig_window} AS before",
        f"lead(head) {contig_window} AS after",
        "head",
    ).filter("left(head, 1) IN ('N', 'n')")
    return add_columns(
        gaps.drop("head"), before=ascii_upper("before"), after=ascii_upper("after")
    )


def with_paths(spans: DataFrame, reads: DataFrame) -> DataFrame:
    """Add the shortest ``path`` from k-mer ``before`` to k-mer ``after``, inclusive, to materialised ``spans``.

    Every k-mer on the path must occur in multiple ``reads`` of the sample. ``path`` is null if no such path exists.
    """
    samples = prepare_lookup(spans.select("sample_id").distinct())
    spectrum = holder_spectrum(
        reads.join(samples, "sample_id"), FLANK_LENGTH, min(_COVERAGE_THRESHOLDS)
    )
    schema = f"{spans.schema.toNullable().toDDL()}, path string"
    return map_with_lookup_tables(
        spans,
        spectrum,
        "sample_id",
        lambda shards: partial(_find_bridging_paths, shards),
        schema,
    )


def _find_bridging_paths(
    shards: pa.RecordBatch, spans: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    paths = np.full(len(spans), None)
    for min_coverage in _COVERAGE_THRESHOLDS:
        spectrum = Spectrum.of(
            shards, both_strands_of=FLANK_LENGTH, lowest_count=min_coverage
        )
        sources, targets = (
            _lookup_flank_nodes(spectrum, spans[flank_col])
            for flank_col in ("before", "after")
        )
        if len(
            pending_rows := np.flatnonzero(
                (sources >= 0) & (targets >= 0) & np.equal(paths, None)
            )
        ):
            is_target = np.isin(np.arange(len(spectrum.words)), targets[pending_rows])
            graph = KmerGraph(
                spectrum, FLANK_LENGTH, 1 + _TIE_BREAK / spectrum.counts[:-1], is_target
            )
            for row in pending_rows:
                for path in graph.cheapest_paths(int(sources[row]), int(targets[row])):
                    paths[row] = decode_bases(graph.spelling(path))
    yield append_columns(spans, path=pa.array(paths, pa.string()))


def _lookup_flank_nodes(spectrum: Spectrum, flanks: pa.Array) -> np.ndarray:
    sequences = Letters.of(flanks)
    nodes = np.full(len(flanks), -1)
    starts, packed_kmers = pack_forward_kmers(
        sequences.codes(), sequences.offsets, FLANK_LENGTH
    )
    nodes[np.searchsorted(sequences.offsets, starts, "right") - 1] = places_in(
        spectrum.words, packed_kmers
    )
    return nodes


def fill_gaps(contigs: DataFrame, reads: DataFrame) -> DataFrame:
    """Return each gap with either its ``fill``, which may have any length, or the ``reason`` it was not filled.

    BAD_FLANK: a flank lacks 31 unambiguous bases. NO_PATH: the reads do not bridge the gap. OVERLAP: the flanks overlap.
    """
    has_valid_flanks = regex_fullmatch(
        "concat(before, after)", f"[{BASES}]{{{2 * FLANK_LENGTH}}}"
    )
    reason_expr = f"""CASE WHEN {has_valid_flanks} IS NOT TRUE THEN 'BAD_FLANK' WHEN path IS NULL THEN 'NO_PATH'
                      WHEN length(path) < {2 * FLANK_LENGTH} THEN 'OVERLAP' END"""
    classified_gaps = add_columns(
        with_paths(checkpointed(find_gaps(contigs)), reads), reason=reason_expr
    )
    fill_expr = f"if(reason IS NULL, substr(path, {FLANK_LENGTH + 1}, length(path) - {2 * FLANK_LENGTH}), NULL)"
    return add_columns(classified_gaps, fill=fill_expr).drop("before", "after", "path")


def apply_fills(contigs: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return all contigs, closing each gap that has a ``fill``."""
    fills = gaps.selectExpr(
        "contig_id", "gap_start AS pos", "repeat('N', gap_length) AS old", "fill AS new"
    )
    return apply_corrections(contigs, fills.filter("new IS NOT NULL")).drop(
        "corrections"
    )
