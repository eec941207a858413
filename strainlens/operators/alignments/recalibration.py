"""Base quality score recalibration (BQSR) from the empirical error rate of each reported quality."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strainlens.functions.batches import count_by_class, runs, append_columns
from strainlens.functions.dna import mask_non_ascii
from strainlens.functions.letters import (
    UNKNOWN_BASE,
    PHRED_OFFSET,
    Letters,
    slice_batches,
)
from strainlens.operators.alignments.genome import (
    PIECE_LETTERS,
    Genome,
    place_in_tile,
    tile_of,
)
from strainlens.operators.alignments.pileup import aligned_blocks
from strainlens.operators.alignments.variants import call_confident_substitutions
from strainlens.operators.relational import add_columns, prepare_lookup, summarise

# Qualities below the minimum mark no-calls and are left unchanged. The maximum is the highest Phred+33 can encode.
LOWEST_REWRITTEN_QUALITY, HIGHEST_QUALITY = 6, 93

_EMPIRICAL_QUALITY = "-10 * log10((sum(mismatches) + 1) / (sum(observations) + 2))"


def build_error_table(records: DataFrame, genome: Genome) -> DataFrame:
    """Count observations and mismatches per sample, reported quality and cycle, excluding the sample's variant sites."""
    segments = genome.along(aligned_blocks(records)).join(
        _masked_tiles(records, genome), ["sample_id", "contig", "tile"], "left"
    )
    with_reference = add_columns(
        segments, letters="coalesce(masked, letters)"
    ).selectExpr(
        "sample_id",
        "first_cycle + cycle_step * (piece_pos - pos) AS first_cycle",
        "cycle_step",
        "substr(bases, piece_pos - pos + 1, piece_size) AS bases",
        "substr(quals, piece_pos - pos + 1, piece_size) AS quals",
        f"{PIECE_LETTERS} AS expected",
    )
    partial_counts = (
        add_columns(with_reference, expected=mask_non_ascii("expected"))
        .sortWithinPartitions("sample_id")
        .mapInArrow(
            _count_errors,
            "sample_id string, reported_quality int, cycle int, observations bigint, mismatches bigint",
        )
    )
    return summarise(
        partial_counts,
        ["sample_id", "reported_quality", "cycle"],
        "sum(observations) AS observations",
        "sum(mismatches) AS mismatches",
        f"{_EMPIRICAL_QUALITY} AS empirical_quality",
    )


def _masked_tiles(records: DataFrame, genome: Genome) -> DataFrame:
    """Return the genome tiles in which a sample has confident substitutions, with those sites masked as N."""
    variant_sites = summarise(
        call_confident_substitutions(records, genome),
        ["sample_id", "contig", f"{tile_of('pos')} AS tile"],
        f"collect_list({place_in_tile('pos')}) AS places",
    )
    masked = variant_sites.join(genome.tiles, ["contig", "tile"]).selectExpr(
        "sample_id",
        "contig",
        "tile",
        "aggregate(places, letters, (text, at) -> overlay(text, 'N', at)) AS masked",
    )
    return prepare_lookup(masked)


def _count_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "bases"):
        sample_indices, samples = runs(batch, ["sample_id"])
        bases = Letters.of(batch["bases"])
        read_codes = bases.codes()
        ref_codes = Letters.of(batch["expected"]).codes()
        first_cycle, cycle_step = (
            bases.per_letter(batch[name].to_numpy())
            for name in ("first_cycle", "cycle_step")
        )
        cycles = first_cycle + cycle_step * bases.positions()
        shape = (len(samples), 128, cycles.max() + 1)
        keys = np.ravel_multi_index(
            (bases.per_letter(sample_indices), Letters.of(batch["quals"]).data, cycles),
            shape,
        )
        is_known = (read_codes != UNKNOWN_BASE) & (ref_codes != UNKNOWN_BASE)
        keys, (matches, mismatches) = count_by_class(
            keys[is_known], (read_codes != ref_codes)[is_known], 2
        )
        sample, encoded_quality, cycle = np.unravel_index(keys, shape)
        yield append_columns(
            samples.take(sample),
            reported_quality=(encoded_quality - PHRED_OFFSET).astype(np.int32),
            cycle=cycle.astype(np.int32),
            observations=matches + mismatches,
            mismatches=mismatches,
        )


def recalibrate(records: DataFrame, error_table: DataFrame) -> DataFrame:
    """Recalibrate ``quals`` using the output of ``build_error_table`` and add the number of qualities ``changed``.

    Each sample's table is reduced to two short strings for ``translate``: the old characters and their replacements.
    """
    quality_mapping = summarise(
        error_table.filter(f"reported_quality >= {LOWEST_REWRITTEN_QUALITY}"),
        ["sample_id", f"char(reported_quality + {PHRED_OFFSET}) AS old"],
        f"char(least(greatest(int(round({_EMPIRICAL_QUALITY})), 1), {HIGHEST_QUALITY}) + {PHRED_OFFSET}) AS new",
    )
    changes = summarise(
        quality_mapping.filter("old != new"),
        ["sample_id"],
        "collect_list(struct(old, new)) AS changes",
    )
    translation_tables = changes.selectExpr(
        "sample_id",
        "array_join(changes.old, '') AS old",
        "array_join(changes.new, '') AS new",
    )
    joined = records.join(
        prepare_lookup(translation_tables), "sample_id", "left"
    ).fillna("", ["old", "new"])
    recalibrated = add_columns(
        joined,
        quals="translate(quals, old, new)",
        changed="length(quals) - length(translate(quals, old, ''))",
    )
    return recalibrated.selectExpr(*records.columns, "changed")
