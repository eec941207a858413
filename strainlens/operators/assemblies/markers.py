"""Estimate genome completeness from bacterial single-copy marker genes."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strainlens.functions import banded
from strainlens.functions.batches import append_columns
from strainlens.functions.dna import normalise_bases, reverse_complement
from strainlens.functions.gene_seeds import GeneSeedIndex
from strainlens.functions.letters import Letters
from strainlens.functions.numbers import percent
from strainlens.functions.proteins import encode_both_strands, translate_codons
from strainlens.operators.assemblies.catalogue import search_catalogue
from strainlens.operators.assemblies.contiguity import deduplicate_contigs
from strainlens.operators.lanes import BatchTransform
from strainlens.operators.quality.completeness import MARKER_CLASSES, JSON_FIELDS
from strainlens.operators.relational import (
    add_columns,
    prepare_lookup,
    summarise,
    union_all,
)
from strainlens.operators.sequences import SubsequenceLookup
from strainlens.workspace import checkpointed, repartition_by_keys

# Thresholds for a complete copy: minimum fraction of the gene aligned (bases or codons) and maximum edit rate (bases).
COMPLETE_SHARE, MOST_EDITS = 0.8, 0.3

# A fragment must match COMPLETE_SHARE of a window of this many bases. Nucleotide alignments must reach this identity.
FRAGMENT_LETTERS, LOWEST_IDENTITY = 90, 0.75

# Seeds whose diagonals differ by no more than this belong to the same copy of a gene.
MAX_DIAGONAL_DRIFT = 50

# Standard scoring scheme for related, rather than identical, nucleotide sequences.
_SCORING = banded.Scoring(match=2, mismatch=3, gap=5, gap_letter=2)
_BAND_PADDING = 16
_LOCUS_KEY = ["contig_id", "sample_id", "marker", "is_reverse", "place"]

# Unrelated genomes share short regions of 75% identity, but these rarely reach this score or have two long exact matches.
_IS_SIGNIFICANT = "(score >= 50 OR path RLIKE '={12}[^ID]*={12}')"


def marker_statuses(contigs: DataFrame, markers: DataFrame) -> DataFrame:
    """Return ``copies`` and ``status`` (single_copy, multi_copy, fragmented or missing) per assembly and gene.

    ``markers`` has one row per known gene variant, with the gene name in ``marker`` and the sequence in ``bases``. Genes
    are compared at both the nucleotide and protein level, so synonymous substitutions do not prevent detection.
    """
    loci = _find_gene_copies(deduplicate_contigs(contigs), markers).filter(
        "is_copy OR is_fragment"
    )
    copy_counts = summarise(
        loci, ["sample_id", "marker"], "count_if(is_copy) AS copies"
    )
    marker_names = markers.selectExpr("collect_set(marker)").scalar()
    expected_markers = (
        contigs.select("sample_id").distinct().withColumn("names", marker_names)
    )
    status_expr = """CASE WHEN copies > 1 THEN 'multi_copy' WHEN copies = 1 THEN 'single_copy'
                     WHEN copies = 0 THEN 'fragmented' ELSE 'missing' END AS status"""
    sample_markers = expected_markers.selectExpr(
        "sample_id", "explode(names) AS marker"
    ).join(copy_counts, ["sample_id", "marker"], "left")
    return sample_markers.selectExpr(
        "sample_id", "marker", status_expr, "coalesce(copies, 0) AS copies"
    )


def summarise_completeness(samples: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return each sample's ``n_markers``, its count and percentage of genes per status, and its complete gene count."""
    conditions = {name: f"status = '{name}'" for name in MARKER_CLASSES} | {
        "complete": "copies > 0"
    }
    counts = summarise(
        samples.join(statuses, "sample_id", "left"),
        ["sample_id"],
        "count(marker) AS n_markers",
        *(
            f"count_if({condition}) AS {name}_count"
            for name, condition in conditions.items()
        ),
    )
    percentages = add_columns(
        counts,
        **{
            f"{name}_pct": percent(f"{name}_count", "n_markers")
            for name in MARKER_CLASSES
        },
    )
    return percentages.selectExpr("sample_id", "n_markers", *JSON_FIELDS)


def marker_completeness(contigs: DataFrame, markers: DataFrame) -> DataFrame:
    """Apply ``summarise_completeness`` to the ``marker_statuses`` of all assemblies."""
    return summarise_completeness(
        contigs.select("sample_id").distinct(), marker_statuses(contigs, markers)
    )


def _find_gene_copies(contigs: DataFrame, markers: DataFrame) -> DataFrame:
    """Return one row per seeded locus, flagged ``is_copy`` or ``is_fragment`` if any variant qualifies.

    Codon matches resolve most loci. For the rest, the variant with the most seeds is aligned first, and the other
    variants are aligned only if it is not a complete copy.
    """
    contigs = contigs.selectExpr(
        "sample_id", "contig_id", f"{normalise_bases('bases')} AS bases"
    )
    variants = (
        markers.filter("bases != ''")
        .selectExpr("marker", f"{normalise_bases('bases')} AS bases")
        .distinct()
    )
    variants = prepare_lookup(
        add_columns(variants, variant="xxhash64(marker, bases)", size="length(bases)")
    )
    seeded_loci = checkpointed(_find_seeded_loci(contigs, variants))
    unresolved_loci = seeded_loci.filter("NOT is_copy")
    top_alignments = checkpointed(
        _aligned(unresolved_loci.filter("turn = 1"), contigs, variants)
    )
    fallback_candidates = unresolved_loci.filter("turn > 1").join(
        top_alignments.filter("NOT is_copy"), _LOCUS_KEY, "left_semi"
    )
    fallback_alignments = _aligned(
        repartition_by_keys(fallback_candidates, "contig_id", "variant"),
        contigs,
        variants,
    )
    classifications = union_all(
        [
            seeded_loci.select(top_alignments.columns),
            top_alignments,
            fallback_alignments,
        ]
    )
    return summarise(
        classifications,
        _LOCUS_KEY,
        "bool_or(is_copy) AS is_copy",
        "bool_or(is_fragment) AS is_fragment",
    )


def seeded_diagonals(contigs: DataFrame, variants: DataFrame) -> DataFrame:
    """Return each ``diagonal`` (the variant start implied by seeds) on either strand, with its matching ``codons``.

    If codon matches show that a diagonal's top-seeded variant is a complete copy, the gene's other variants on that
    diagonal are skipped.
    """

    def make_transform(variant_batch: pa.RecordBatch) -> BatchTransform:
        return partial(
            _find_diagonals,
            GeneSeedIndex(Letters.of(variant_batch["bases"])),
            variant_batch.select(["marker", "variant", "size"]),
        )

    hit_fields = "marker string, variant bigint, size int, is_reverse boolean, diagonal bigint, words bigint"
    schema = f"sample_id string, contig_id bigint, {hit_fields}, codons array<bigint>"
    return search_catalogue(
        contigs.select("sample_id", "contig_id", "bases"),
        variants,
        make_transform,
        schema,
    )


def _find_diagonals(
    seed_index: GeneSeedIndex, variants: pa.RecordBatch, contigs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    strands = encode_both_strands(Letters.of(contigs["bases"]))
    residues = translate_codons(strands)
    variant_lengths = variants["size"].to_numpy()
    hits = seed_index.diagonals(strands, residues)
    marker_names = variants["marker"].dictionary_encode("encode")
    diagonal_ids = np.cumsum(np.diff([hits.rows, hits.origins], prepend=-1).any(0))
    _, group_ids = np.unique(
        diagonal_ids * len(marker_names)
        + marker_names.indices.to_numpy()[hits.variants],
        return_inverse=True,
    )
    sort_order = np.lexsort((-hits.seeds, group_ids))
    top_indices = sort_order[np.diff(group_ids[sort_order], prepend=-1) > 0]
    is_pending = np.ones(len(group_ids), bool)

    def build_hit_batch(hit_indices: np.ndarray, codons: Letters) -> pa.RecordBatch:
        rows, variant_indices, origins, word_counts, _ = hits.take(hit_indices)
        hit_variants = variants.take(variant_indices)
        is_reverse = rows >= len(contigs)
        return append_columns(
            contigs.drop_columns("bases").take(
                np.minimum(rows, 2 * len(contigs) - 1 - rows)
            ),
            **{name: hit_variants[name] for name in hit_variants.column_names},
            is_reverse=is_reverse,
            diagonal=np.where(
                is_reverse,
                strands.lengths[rows] - origins - variant_lengths[variant_indices],
                origins,
            ),
            words=word_counts,
            codons=pa.ListArray.from_arrays(
                codons.offsets.astype(np.int32), codons.data
            ),
        )

    confirmed, codons = seed_index.confirmed(strands, residues, hits.take(top_indices))
    yield build_hit_batch(top_indices[confirmed], codons)
    complete_groups = confirmed[
        codons.lengths
        >= COMPLETE_SHARE
        * (variant_lengths[hits.variants[top_indices[confirmed]]] // 3)
    ]
    is_pending[top_indices] = False
    remaining_indices = np.flatnonzero(
        is_pending & ~np.isin(group_ids, complete_groups)
    )
    confirmed, codons = seed_index.confirmed(
        strands, residues, hits.take(remaining_indices)
    )
    yield build_hit_batch(remaining_indices[confirmed], codons)


def _find_seeded_loci(contigs: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the candidate start range (``low`` to ``high``) and codon-based classification per locus and variant."""
    diagonals = seeded_diagonals(contigs, variants)
    diagonal_window = (
        f"OVER (PARTITION BY {', '.join(_LOCUS_KEY[:-1])} ORDER BY diagonal, variant)"
    )
    is_new_locus = f"diagonal - lag(diagonal) {diagonal_window} > {MAX_DIAGONAL_DRIFT}"
    flagged_diagonals = add_columns(
        repartition_by_keys(diagonals, "contig_id"), is_new=is_new_locus
    )
    loci = summarise(
        add_columns(flagged_diagonals, place=f"count_if(is_new) {diagonal_window}"),
        [*_LOCUS_KEY, "variant", "size"],
        f"min(diagonal) - {_BAND_PADDING} AS low",
        f"max(diagonal) + {_BAND_PADDING} AS high",
        "sum(words) AS words",
        "sort_array(array_distinct(flatten(collect_list(codons)))) AS codons",
    )
    fragment_codons = FRAGMENT_LETTERS // 3
    locus_partition = f"PARTITION BY {', '.join(_LOCUS_KEY)}"
    spans_expr = f"transform(codons, (codon, n) -> get(codons, n + {round(COMPLETE_SHARE * fragment_codons) - 1}) - codon)"
    return add_columns(
        loci,
        turn=f"row_number() OVER ({locus_partition} ORDER BY words DESC, variant)",
        is_copy=f"bool_or(size(codons) >= {COMPLETE_SHARE} * (size DIV 3)) OVER ({locus_partition})",
        is_fragment=f"(array_min({spans_expr}) < {fragment_codons}) IS TRUE",
    ).drop("codons")


def _aligned(loci: DataFrame, contigs: DataFrame, variants: DataFrame) -> DataFrame:
    """Flag each locus as a copy or fragment based on each variant's best local nucleotide alignment."""
    region_lookup = SubsequenceLookup(loci, "high - low + size")
    region_lookup.fetch("window", contigs, ["contig_id"], "low", "high - low + size")
    query_expr = f"if(is_reverse, {reverse_complement('bases')}, bases) AS query"
    unanchored = banded.UNANCHORED
    alignment_inputs = region_lookup.rows.join(
        variants.select("variant", "bases"), "variant"
    ).selectExpr(
        *_LOCUS_KEY,
        "size",
        query_expr,
        "window",
        f"{unanchored} AS entry",
        f"{unanchored} AS exit",
    )
    schema = f"{alignment_inputs.select(*_LOCUS_KEY, 'size').schema.toNullable().toDDL()}, {banded.ALIGNMENT_SCHEMA}"
    alignment_stats = add_columns(
        alignment_inputs.mapInArrow(
            partial(banded.align_batches, scoring=_SCORING), schema
        ),
        matches="length(translate(path, 'X?ID', ''))",
        paired="length(translate(path, '?ID', ''))",
    )
    is_valid_hit = f"matches >= {LOWEST_IDENTITY} * paired AND {_IS_SIGNIFICANT}"
    edit_count = "size - matches + length(translate(path, '=X?I', ''))"
    return alignment_stats.selectExpr(
        *_LOCUS_KEY,
        f"{is_valid_hit} AND paired >= {COMPLETE_SHARE} * size AND {edit_count} <= {MOST_EDITS} * size AS is_copy",
        f"{is_valid_hit} AND matches >= {COMPLETE_SHARE} * {FRAGMENT_LETTERS} AS is_fragment",
    )
