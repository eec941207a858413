"""Detect substitutions and indels against a sample's reference genome, and call haploid variants."""

import math

from pyspark.sql import DataFrame

from strainlens.functions import sam
from strainlens.functions.dna import BASES
from strainlens.functions.sam import SamFlag
from strainlens.functions.text import sql_literals, upper_case
from strainlens.operators.alignments.genome import PIECE_LETTERS, Genome, tile_of
from strainlens.operators.alignments.pileup import COUNT_COLUMNS, SITE_KEY, pileup
from strainlens.operators.relational import add_columns, prepare_lookup, summarise
from strainlens.workspace import checkpointed

# A high-confidence allele requires a depth of at least 5 and an allele frequency of at least 80%.
IS_HIGH_CONFIDENCE = "(depth >= 5 AND 5 * support >= 4 * depth)"
_IS_CANDIDATE = "support >= 2 AND 2 * support > depth"

# A read counts towards an indel's spanning depth if it extends this many bases on both sides.
_FLANK = 10

# True if most reads at a position support the same non-reference base.
_HAS_NON_REF_MAJORITY = " OR ".join(
    f"(ref_base != '{base}' AND 2 * {column} > depth)"
    for base, column in COUNT_COLUMNS.items()
)


def find_substitutions(pileup_df: DataFrame) -> DataFrame:
    """Return each observed non-reference base with its read ``support`` and the site's ``depth``."""
    stack_args = ", ".join(
        f"'{base}', {column}" for base, column in COUNT_COLUMNS.items()
    )
    allele_counts = pileup_df.selectExpr(
        *SITE_KEY,
        "ref_base AS ref",
        f"stack({len(BASES)}, {stack_args}) AS (alt, support)",
        "depth",
    )
    return allele_counts.filter(
        f"support > 0 AND alt != ref AND ref IN ({sql_literals(BASES)})"
    )


def call_confident_substitutions(records: DataFrame, genome: Genome) -> DataFrame:
    """Return the high-confidence substitutions."""
    return find_substitutions(
        pileup(records, genome).filter(_HAS_NON_REF_MAJORITY)
    ).filter(IS_HIGH_CONFIDENCE)


def indels(records: DataFrame, genome: Genome) -> DataFrame:
    """Return insertions and deletions, anchored at the preceding base, with total and reverse-strand support.

    Identical events are aggregated first, so the reference is looked up once per event rather than once per read.
    """
    gapped = records.filter("contains(cigar, 'I') OR contains(cigar, 'D')")
    operations = gapped.selectExpr("*", f"inline({sam.CIGAR_OPERATIONS})")
    events = summarise(
        operations.filter("op IN ('I', 'D') AND after_aligning"),
        [
            "sample_id",
            "contig",
            "genome_pos - 1 AS pos",
            "if(op = 'D', size + 1, 1) AS size",
            f"if(op = 'I', {upper_case('substr(bases, read_pos, size)')}, '') AS inserted",
        ],
        "count(*) AS support",
        f"count_if({sam.has_flag(SamFlag.REVERSE)}) AS reverse_support",
    )
    with_ref = summarise(
        genome.along(events),
        events.columns,
        f"array_join(sort_array(collect_list(struct(tile, {upper_case(PIECE_LETTERS)} AS text))).text, '') AS ref",
    )
    return with_ref.selectExpr(
        *SITE_KEY,
        "ref",
        "left(ref, 1) || inserted AS alt",
        "support",
        "reverse_support",
    )


def call_candidate_variants(records: DataFrame, genome: Genome) -> DataFrame:
    """Return substitutions and indels supported by at least two reads and by more than half of the site's depth."""
    indel_calls = checkpointed(indels(records, genome).filter("support >= 2"))
    indel_sites = prepare_lookup(
        indel_calls.selectExpr(*SITE_KEY, "true AS has_gap").distinct()
    )
    # Nearly all positions match the reference. The rest are used twice and are few enough to checkpoint.
    sites = checkpointed(
        pileup(records, genome)
        .join(indel_sites, SITE_KEY, "left")
        .filter(f"has_gap OR {_HAS_NON_REF_MAJORITY}")
    )
    indel_calls = indel_calls.join(sites, SITE_KEY, "left").selectExpr(
        *SITE_KEY, "ref", "alt", "support", "coalesce(depth, 0) AS depth"
    )
    return find_substitutions(sites).unionByName(indel_calls).filter(_IS_CANDIDATE)


def call_variants_with_spanning_depth(records: DataFrame, genome: Genome) -> DataFrame:
    """Call variants like ``call_candidate_variants``, but count only spanning reads in an indel's ``depth``.

    A read that ends in or just after a long indel is clipped there and is uninformative, yet still appears in the
    pileup. Similarly, substitutions inside a deletion come from misaligned read ends and are excluded.
    """
    indel_calls = checkpointed(indels(records, genome).filter("support >= 2"))
    reads = records.selectExpr(
        "sample_id", "contig", "pos AS first", f"pos + {sam.GENOME_SPAN} - 1 AS last"
    )
    reads = add_columns(
        reads, tile=f"explode(sequence({tile_of('first')}, {tile_of('last')}))"
    )
    sites = prepare_lookup(
        indel_calls.selectExpr(*SITE_KEY, f"{tile_of('pos')} AS tile").distinct()
    )
    nearby_reads = reads.join(sites, ["sample_id", "contig", "tile"])
    spanning_reads = nearby_reads.filter(
        f"pos - first >= {_FLANK} AND last - pos > {_FLANK}"
    )
    indel_calls = indel_calls.join(
        summarise(spanning_reads, SITE_KEY, "count(*) AS depth"), SITE_KEY, "left"
    )
    indel_calls = indel_calls.selectExpr(
        *SITE_KEY, "ref", "alt", "support", "greatest(depth, support) AS depth"
    ).filter(_IS_CANDIDATE)
    indel_calls = checkpointed(indel_calls)
    deleted_sites = add_columns(
        indel_calls.filter("length(ref) > 1"),
        pos="explode(sequence(pos + 1, pos + length(ref) - 1))",
    )
    substitutions = find_substitutions(
        pileup(records, genome).filter(_HAS_NON_REF_MAJORITY)
    ).filter(_IS_CANDIDATE)
    return substitutions.join(deleted_sites, SITE_KEY, "left_anti").unionByName(
        indel_calls
    )


def call_variants(
    candidates: DataFrame,
    error_rate: float = 0.01,
    prior: float = 0.001,
    min_quality: float = 30,
) -> DataFrame:
    """Call haploid variants. ``quality`` is the Phred-scaled probability that the sample lacks the allele.

    The model assumes that each read reports the sample's single allele, with errors at ``error_rate``. A candidate
    is called if it is high-confidence or reaches ``min_quality``.
    """
    read_log_odds = math.log(1 / error_rate - 1)
    prior_penalty = math.log(1 / prior - 1)
    log_odds = f"(support - greatest(depth - support, 0)) * {read_log_odds}D - {prior_penalty}D"
    quality = f"(greatest({log_odds}, 0) + log1p(exp(-abs({log_odds})))) * {10 / math.log(10)}D"
    scored = add_columns(candidates, quality=quality)
    return scored.filter(f"{IS_HIGH_CONFIDENCE} OR quality >= {min_quality}")
