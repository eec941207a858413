"""Build position-specific protein profiles of marker genes and search for them in all six reading frames."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strainlens.functions import proteins
from strainlens.functions.dna import BASES, normalise_bases, mask_non_ascii
from strainlens.functions.letters import Letters
from strainlens.functions.proteins import GENETIC_CODE, RESIDUES
from strainlens.operators.assemblies.catalogue import search_catalogue
from strainlens.operators.lanes import BatchTransform
from strainlens.operators.relational import (
    add_columns,
    last_per_key,
    summarise,
    union_all,
)

PROFILES_SCHEMA = "marker string, variants bigint, scores array<double>"
_HIT_SCHEMA = (
    "contig_id bigint, marker string, contig_start int, contig_end int, sample_id string, is_reverse boolean, "
    "protein string, score double"
)

# Seed with four-residue words, falling back to single residues if the profile is too short to seed reliably.
_WORD_SIZE, _FEWEST_POSITIONS = 4, 24


def build_profiles(markers: DataFrame) -> DataFrame:
    """Build a scoring matrix per ``marker``, flattened into ``scores`` by position and then in ``RESIDUES`` order.

    A profile uses the gene's n distinct translations of the most common length, preferring the longest on a tie. A
    residue that occurs in c of them at a position scores log2((21c + 1) / (n + 1)) there, and X scores 0.
    """
    codon_index = f"int(conv(translate(codon, '{BASES}', '0123'), 4, 10))"
    residue_expr = (
        f"if(contains(codon, 'N'), 'X', substr('{GENETIC_CODE}', {codon_index} + 1, 1))"
    )
    codons_expr = f"regexp_extract_all({normalise_bases('bases')}, '...', 0)"
    translations = markers.selectExpr(
        "marker", f"transform({codons_expr}, codon -> {residue_expr}) AS residues"
    ).distinct()
    translations = add_columns(translations, length="size(residues)")
    length_counts = summarise(
        translations, ["marker", "length"], "count(*) AS variants"
    )
    modal_translations = translations.join(
        last_per_key(length_counts, ["marker"], "variants", "length"),
        ["marker", "length"],
    )
    count_exprs = ", ".join(
        f"count_if(residue = '{residue}')" for residue in RESIDUES[: proteins.UNKNOWN]
    )
    position_counts = summarise(
        modal_translations.selectExpr(
            "marker", "variants", "posexplode(residues) AS (position, residue)"
        ),
        ["marker", "variants", "position"],
        f"array({count_exprs}) AS counts",
    )
    scores_expr = f"array_append(transform(counts, c -> log2(({proteins.UNKNOWN} * c + 1) / (variants + 1))), 0D)"
    flatten_expr = (
        "flatten(sort_array(collect_list(struct(position, scores))).scores) AS scores"
    )
    return summarise(
        add_columns(position_counts, scores=scores_expr),
        ["marker", "variants"],
        flatten_expr,
    )


def search_profiles(contigs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Find codon-aligned regions whose ``protein`` reaches at least half the maximum ``score`` of a marker's profile.

    Each region is aligned to the full profile with a gap penalty of 6 per residue or position. ``contig_start`` and
    ``contig_end`` are 1-based. If hits for the same marker overlap, only the highest-scoring one is kept.
    """
    sequences = contigs.selectExpr(
        "contig_id", "sample_id", f"{mask_non_ascii('bases')} AS bases"
    )
    is_long = f"size(scores) >= {_FEWEST_POSITIONS * len(RESIDUES)}"
    schema = to_arrow_schema(StructType.fromDDL(_HIT_SCHEMA))
    return union_all(
        search_catalogue(
            sequences,
            profiles.where(condition),
            partial(_make_search_step, word_size, schema),
            _HIT_SCHEMA,
        )
        for condition, word_size in ((is_long, _WORD_SIZE), (f"NOT {is_long}", 1))
    )


def _make_search_step(
    word_size: int, schema: pa.Schema, profiles: pa.RecordBatch
) -> BatchTransform:
    score_matrices = [
        scores.values.to_numpy().reshape(-1, len(RESIDUES))
        for scores in profiles["scores"]
    ]
    return partial(
        _find_hits,
        proteins.ProfileSearch(score_matrices, word_size),
        profiles["marker"].to_pylist(),
        schema,
    )


def _find_hits(
    search: proteins.ProfileSearch,
    markers: list[str],
    schema: pa.Schema,
    contigs: pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    strands = proteins.encode_both_strands(Letters.of(contigs["bases"]))
    residues = proteins.translate_codons(strands)
    alphabet = np.frombuffer(RESIDUES.encode(), np.uint8)
    accepted_intervals, rows = defaultdict(list), []
    for score, profile, strand, hit_start, hit_end in sorted(
        search.hits(strands, residues), reverse=True
    ):
        row, is_reverse = min(strand, 2 * len(contigs) - 1 - strand), strand >= len(
            contigs
        )
        start = (
            strands.offsets[strand + 1] - hit_end
            if is_reverse
            else hit_start - strands.offsets[strand]
        )
        stop = start + hit_end - hit_start
        if all(
            stop <= other_start or other_stop <= start
            for other_start, other_stop in accepted_intervals[row, profile]
        ):
            accepted_intervals[row, profile].append((start, stop))
            protein = alphabet[residues[hit_start:hit_end:3]].tobytes().decode()
            locus = (
                contigs["contig_id"][row],
                markers[profile],
                start + 1,
                stop,
                contigs["sample_id"][row],
            )
            rows.append(
                dict(
                    zip(schema.names, (*locus, is_reverse, protein, score), strict=True)
                )
            )
    yield pa.RecordBatch.from_pylist(rows, schema)
