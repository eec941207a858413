"""Alignment record validation and duplicate marking."""

from pyspark.sql import DataFrame

from strainlens.functions import sam
from strainlens.functions.letters import quality_sum
from strainlens.functions.sam import SamFlag
from strainlens.functions.text import regex_fullmatch
from strainlens.operators.alignments.genome import Genome, tile_of
from strainlens.operators.relational import (
    add_columns,
    prepare_lookup,
    disable_broadcast,
    summarise,
)
from strainlens.workspace import checkpointed, repartition_by_keys

# Matches mapped records that pass every check in ``with_validation_faults``.
IS_VALID_MAPPED = f"({sam.IS_MAPPED} AND fault IS NULL)"

MIN_SCORED_QUALITY = 15
MIN_MAPQ = 20

_TEMPLATE_KEY = ["sample_id", "read_name"]


def with_validation_faults(alignments: DataFrame, genome: Genome) -> DataFrame:
    """Add a ``fault`` column with the first validation check that a mapped record fails, or null otherwise."""
    fault_expr = f"""CASE WHEN NOT {sam.IS_MAPPED} THEN NULL
                     WHEN contig_length IS NULL THEN 'UNKNOWN_CONTIG'
                     WHEN NOT {sam.HAS_VALID_CIGAR} THEN 'BAD_CIGAR'
                     WHEN (length(bases) = length(quals) AND length(bases) = {sam.READ_SPAN}) IS NOT TRUE
                          THEN 'BAD_LENGTH'
                     WHEN NOT {regex_fullmatch("quals", "[!-~]*+")} THEN 'BAD_QUALITY'
                     WHEN (pos >= 1 AND pos + {sam.GENOME_SPAN} - 1 <= contig_length) IS NOT TRUE
                          THEN 'OFF_CONTIG' END"""
    return alignments.join(genome.lengths, "contig", "left").selectExpr(
        *alignments.columns, f"{fault_expr} AS fault"
    )


def mark_duplicates(validated_records: DataFrame) -> DataFrame:
    """Set the duplicate flag on mapped records of templates that duplicate a better one, and clear it elsewhere.

    Detection shuffles only one small row per template. The result is then joined to the records as a lookup.
    """
    duplicates = prepare_lookup(_find_duplicate_templates(validated_records))
    joined = validated_records.join(
        add_columns(duplicates, is_copy="true"), _TEMPLATE_KEY, "left"
    )
    duplicate_bit = SamFlag.DUPLICATE.value
    marked_records = add_columns(
        joined,
        flag=f"if(is_copy AND {sam.IS_MAPPED}, flag | {duplicate_bit}, flag & ~{duplicate_bit})",
    )
    return marked_records.selectExpr(*validated_records.columns)


def _summarise_templates(validated_records: DataFrame) -> DataFrame:
    """Return each template's quality score and its set of ends: the unclipped 5' positions of its reads."""
    five_prime_expr = f"""if({sam.has_flag(SamFlag.REVERSE)},
                   concat('R', pos + {sam.GENOME_SPAN} - 1 + {sam.TRAILING_CLIP}),
                   concat('F', pos - {sam.LEADING_CLIP}))"""
    reads = validated_records.filter(
        f"{sam.IS_PRIMARY} AND {IS_VALID_MAPPED}"
    ).selectExpr(
        *_TEMPLATE_KEY,
        f"concat_ws(':', {five_prime_expr}, length(contig), contig) AS read_end",
        "quals",
    )
    scored = reads.withColumn(
        "score",
        quality_sum("quals", lambda quality: quality * (quality >= MIN_SCORED_QUALITY)),
    )
    return summarise(
        scored,
        _TEMPLATE_KEY,
        "sort_array(collect_set(read_end)) AS ends",
        "sum(score) AS score",
    )


def _find_duplicate_templates(validated_records: DataFrame) -> DataFrame:
    """Return all but the best template per set of ends. Aggregating with ``min`` avoids collecting duplicate groups.

    A template with multiple ends also emits a null sentinel for each individual end. Sentinels sort first, so
    single-ended templates at those positions are always duplicates.
    """
    templates = checkpointed(_summarise_templates(validated_records))
    candidate_expr = (
        "struct(array_join(ends, ' ') AS lot, -score AS handicap, read_name AS bidder)"
    )
    sentinels_expr = "transform(ends, e -> struct(e AS lot, bigint(NULL) AS handicap, string(NULL) AS bidder))"
    candidates = templates.selectExpr(
        "sample_id",
        f"inline(concat(array({candidate_expr}), if(size(ends) > 1, {sentinels_expr}, array())))",
    )
    best_templates = summarise(
        candidates,
        ["lot", "sample_id"],
        "min(struct(handicap, bidder)).bidder AS read_name",
    )
    return templates.join(
        disable_broadcast(best_templates.select(_TEMPLATE_KEY)),
        _TEMPLATE_KEY,
        "left_anti",
    ).select(_TEMPLATE_KEY)


def filter_usable_records(marked_records: DataFrame) -> DataFrame:
    """Keep valid, mapped primary records that meet ``MIN_MAPQ``, excluding QC failures and duplicates."""
    excluded_flags = (
        SamFlag.SECONDARY | SamFlag.FAILED | SamFlag.DUPLICATE | SamFlag.SUPPLEMENTARY
    )
    usable_records = marked_records.filter(
        f"{sam.lacks(excluded_flags)} AND mapq >= {MIN_MAPQ} AND {IS_VALID_MAPPED}"
    )
    return usable_records.selectExpr(
        "sample_id", "flag", "contig", "pos", "cigar", "bases", "quals"
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate identical records and checkpoint them, partitioned by sample, contig and start tile.

    A pileup shuffles one matrix per tile per task, which without this partitioning can mean one per read.
    """
    partitioned = repartition_by_keys(
        add_columns(records, tile=tile_of("pos")), "sample_id", "contig", "tile"
    )
    return checkpointed(partitioned.distinct().drop("tile"))
