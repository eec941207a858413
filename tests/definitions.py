"""Brute-force Python reference implementations that compute the expected results of the sequence jobs."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import product
from pathlib import Path
from statistics import median_low

import numpy as np
import pyarrow.parquet as pq

from tests.support import canonical_kmers, other_strand

# The standard genetic code in conventional codon table order, from TTT to GGG.
_STANDARD_AMINO_ACIDS = (
    "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"
)
CODON_TABLE = dict(
    zip(map("".join, product("TCAG", repeat=3)), _STANDARD_AMINO_ACIDS, strict=True)
)


def table(data_dir: Path, *table_names: str) -> list[dict]:
    return [
        row
        for name in table_names
        for row in pq.read_table(data_dir / f"{name}.parquet").to_pylist()
    ]


def group_by_sample(rows: Iterable[dict]) -> dict[str, list[dict]]:
    rows_by_sample = defaultdict(list)
    for row in rows:
        rows_by_sample[row["sample_id"]].append(row)
    return rows_by_sample


def deduplicate_contigs(contigs: list[dict]) -> list[dict]:
    latest_first = sorted(
        (row for row in contigs if row["bases"]), key=lambda row: -row["contig_id"]
    )
    return list(
        {
            (row["sample_id"], row["header"], row["bases"]): row for row in latest_first
        }.values()
    )


def assemblies(data_dir: Path, table_name: str) -> dict[str, list[dict]]:
    return group_by_sample(deduplicate_contigs(table(data_dir, table_name)))


def references(
    data_dir: Path, sample_assemblies: dict[str, str]
) -> dict[str, dict[str, str]]:
    """Map each sample to its reference sequences by contig name, or to an empty dict if it has no reference."""
    genomes = defaultdict(dict)
    for row in table(data_dir, "genomes"):
        genomes[row["assembly"]][row["contig"]] = row["bases"].upper()
    return defaultdict(
        dict,
        {sample: genomes[assembly] for sample, assembly in sample_assemblies.items()},
    )


def get_mate_sequences(pairs: Iterable[dict], mates=(1, 2)) -> list[str]:
    return [
        pair[f"bases{mate}"].upper()
        for pair in pairs
        for mate in mates
        if pair[f"bases{mate}"] is not None
    ]


def words(sequence: str, k: int) -> list[str]:
    return [sequence[start : start + k] for start in range(len(sequence) - k + 1)]


def holders(reads: Iterable[str], k: int) -> Counter:
    """Count the distinct reads containing each k-mer, keyed by both the k-mer and its reverse complement."""
    distinct_reads = {min(read, other_strand(read)) for read in reads}
    counts = Counter(
        kmer for read in distinct_reads for kmer in set(canonical_kmers(read, k))
    )
    return counts | Counter(
        {other_strand(kmer): count for kmer, count in counts.items()}
    )


def find_nearest_solid_sequences(read: str, counts: Counter) -> set[str]:
    """Return the sequences with only solid 21-mers that take the fewest substitutions (at most two) in the read."""
    candidates = {read}
    for edits_left in (2, 1, 0):
        weak_starts = {
            seq: [pos for pos, kmer in enumerate(words(seq, 21)) if counts[kmer] < 5]
            for seq in candidates
        }
        if (
            solid_sequences := {seq for seq in candidates if not weak_starts[seq]}
        ) or not edits_left:
            return solid_sequences
        candidates = {
            seq[:pos] + base + seq[pos + 1 :]
            for seq, starts in weak_starts.items()
            for pos in range(
                starts[0] if edits_left > 1 else starts[-1], starts[0] + 21
            )
            for base in "ACGT"
            if edits_left > 1
            or counts[(seq[:pos] + base + seq[pos + 1 :])[starts[0] :][:21]] >= 5
        }


def find_shortest_gap_fills(
    left_flank: str, right_flank: str, counts: Counter, min_support: int
) -> list[str]:
    """Return up to two shortest sequences between the flanks whose 31-mers all have at least ``min_support`` reads."""
    frontier, visited = (
        {left_flank: [""]} if counts[left_flank] >= min_support else {}
    ), set()
    while frontier:
        if len(frontier.get(right_flank, [""])[0]) >= 31:
            return [path[:-31] for path in frontier[right_flank]]
        visited = visited | frontier.keys()
        next_frontier = defaultdict(list)
        for (kmer, paths), base in product(frontier.items(), "ACGT"):
            if (
                counts[kmer[1:] + base] >= min_support
                and kmer[1:] + base not in visited
            ):
                next_frontier[kmer[1:] + base] += [path + base for path in paths[:2]]
        frontier = next_frontier
    return []


def build_expected_scaffolds(contigs: list[dict], pairs: list[dict]) -> list[tuple]:
    """Return the (contig_id, scaffold_id, place, is_reverse, gap_before) rows for one assembly."""
    lengths = {row["contig_id"]: len(row["bases"]) for row in contigs}
    kmer_index = defaultdict(list)
    for row, is_forward in product(contigs if pairs else (), (True, False)):
        strand = (
            row["bases"].upper() if is_forward else other_strand(row["bases"].upper())
        )
        for pos, kmer in enumerate(words(strand, 31)):
            kmer_index[kmer].append(((row["contig_id"], is_forward), len(strand) - pos))
    insert_sizes = []
    links = defaultdict(lambda: defaultdict(list))
    for pair in pairs:
        hits = [
            kmer_index[read[:31]]
            for read in get_mate_sequences([pair])
            if re.match("[ACGT]{31}", read)
        ]
        if list(map(len, hits)) == [1, 1]:
            ((end1, distance1),), ((end2, distance2),) = hits
            if end1[0] != end2[0] and distance1 + distance2 <= 1000:
                links[end1][end2].append(distance1 + distance2)
                links[end2][end1].append(distance1 + distance2)
            elif (
                end1[0] == end2[0]
                and end1 != end2
                and distance1 + distance2 > lengths[end1[0]]
            ):
                insert_sizes.append(distance1 + distance2 - lengths[end1[0]])

    def is_dominant_link(end, other):
        competing_counts = [
            len(distances)
            for neighbor, distances in links[end].items()
            if neighbor != other
        ]
        return len(links[end][other]) >= 5 and len(links[end][other]) > 2 * max(
            competing_counts, default=0
        )

    joins = {
        end: other
        for end in links
        for other in links[end]
        if is_dominant_link(end, other) and is_dominant_link(other, end)
    }
    rows = {}
    for scaffold_id in sorted(lengths):
        entry_end = (scaffold_id, False)
        while (
            entry_end in joins
            and (entry_end := (joins[entry_end][0], not joins[entry_end][1]))[0]
            != scaffold_id
        ):
            pass
        ordinal, gap = 1, None
        while entry_end and entry_end[0] not in rows:
            rows[entry_end[0]], exit_end = (
                entry_end[0],
                scaffold_id,
                ordinal,
                entry_end[1],
                gap,
            ), (entry_end[0], not entry_end[1])
            entry_end = joins.get(exit_end)
            ordinal = ordinal + 1
            gap = (
                median_low(insert_sizes) - median_low(links[exit_end][entry_end])
                if entry_end and insert_sizes
                else None
            )
    return list(rows.values())


def translation(bases: str) -> str:
    return "".join(
        CODON_TABLE.get(codon, "X")
        for codon in re.findall("...", bases.upper(), re.DOTALL)
    )


def build_protein_profile(variants: Iterable[str]) -> np.ndarray:
    """Build a position-specific scoring matrix: one row per position, indexed by residue character code."""
    proteins = set(map(translation, variants))
    _, modal_length = max(
        (count, length) for length, count in Counter(map(len, proteins)).items()
    )
    residues = np.array(
        [list(protein.encode()) for protein in proteins if len(protein) == modal_length]
    )
    scores = np.log2(
        (21 * (residues[:, :, None] == np.arange(128)).sum(0) + 1) / (len(residues) + 1)
    )
    scores[:, ord("X")] = 0
    return scores


def compute_profile_scores(
    profile: np.ndarray, protein: str, *, from_anywhere: bool
) -> np.ndarray:
    """Return the best full-profile alignment score for each end offset in the protein."""
    residues = np.array(list(protein.encode()), int)
    gap_costs = 6.0 * np.arange(len(protein) + 1)
    scores = 0 * gap_costs if from_anywhere else -gap_costs
    for position_scores in profile:
        scores = np.maximum(
            scores - 6, np.append(-math.inf, scores[:-1] + position_scores[residues])
        )
        scores = np.maximum.accumulate(scores + gap_costs) - gap_costs
    return scores


def compute_best_profile_score(profile: np.ndarray, bases: str) -> float:
    frames = (
        translation(strand[shift:])
        for strand in (bases, other_strand(bases))
        for shift in range(3)
    )
    return max(
        compute_profile_scores(profile, frame, from_anywhere=True).max()
        for frame in frames
    )


def apply_structural_variant(
    bases: str, pos: int, kind: str, length: int, inserted: str | None
) -> str:
    alt_bases = {
        "DEL": "",
        "INV": other_strand(bases[pos : pos + length]),
        "INS": inserted,
    }[kind]
    return bases[:pos] + alt_bases + bases[pos + length * (kind != "INS") :]


def get_junction_sequences(bases: str, *breakpoints: int) -> list[str]:
    return [bases[max(pos - 20, 0) : pos + 20] for pos in breakpoints]


def has_supporting_read(junction: str, reads: Iterable[str]) -> bool:
    """Return whether any read contains the 40-base junction with at most four edits.

    Four edits leave at least one of its five 8-base seeds intact, so reads are prefiltered by exact seed match.
    """
    for read in (strand for bases in reads for strand in (bases, other_strand(bases))):
        if any(seed in read for seed in words(junction, 8)[::8]):
            read_bases = np.array(list(read))
            gap_costs = np.arange(len(read) + 1)
            edits = 0 * gap_costs
            for base in junction:
                edits = np.minimum(
                    edits + 1,
                    np.append(len(junction), edits[:-1] + (read_bases != base)),
                )
                edits = np.minimum.accumulate(edits - gap_costs) + gap_costs
            if edits.min() <= 4:
                return True
    return False


def find_high_confidence_variants(
    genome: dict[str, str], counts: Counter
) -> Iterator[tuple]:
    """Yield (contig, pos, kind, length, inserted) for each well-supported structural variant.

    Each novel junction 40-mer must occur in at least five reads, and each reference junction in at most one.
    """
    strands = "|".join([*genome.values(), *map(other_strand, genome.values())])
    flank_counts = Counter(words(strands, 20))
    ref_kmers = set(words(strands, 40))
    right_flanks = defaultdict(list)
    novel_kmers = {kmer for kmer, count in counts.items() if count >= 5} - ref_kmers
    for kmer in novel_kmers:
        right_flanks[kmer[:20]].append(kmer[20:])
    for contig, bases in genome.items():
        for pos, right in (
            (pos, right)
            for pos in range(20, len(bases))
            for right in right_flanks[bases[pos - 20 : pos]]
        ):
            deletion_length = bases.find(right) - pos
            inversion_length = bases.find(other_strand(right)) + 20 - pos
            candidates = [
                ("DEL", deletion_length, None),
                ("INV", inversion_length, None),
            ]
            paths = [bases[pos - 20 : pos] + right]
            while paths and not (
                complete := [
                    path for path in paths if path.endswith(bases[pos : pos + 20])
                ]
            ):
                paths = [
                    p + b
                    for p in paths[:8]
                    for b in "ACGT"
                    if p[-39:] + b in novel_kmers and p[-39:] + b not in p
                ]
            for kind, length, inserted in candidates + [
                ("INS", len(path) - 40, path[20:-20]) for path in complete[:1]
            ]:
                alt_junctions = get_junction_sequences(
                    apply_structural_variant(bases, pos, kind, length, inserted),
                    pos,
                    pos + length * (kind != "DEL"),
                )
                ref_junctions = get_junction_sequences(
                    bases, pos, pos + length * (kind != "INS")
                )
                is_ref_absent = all(
                    counts[kmer] < 2
                    and flank_counts[kmer[:20]] == flank_counts[kmer[20:]] == 1
                    for kmer in ref_junctions
                )
                if (
                    length >= 50
                    and novel_kmers.issuperset(alt_junctions)
                    and is_ref_absent
                ):
                    yield contig, pos, kind, length, inserted


def compute_best_block_score(contig: str, sequences: Iterable[str]) -> int:
    """Return the best total score over alignment blocks: match +1, mismatch -4, gap -(6 + length), block -64."""
    strands = [
        strand
        for bases in sequences
        for strand in (bases.upper(), other_strand(bases.upper()))
    ]
    reference = np.frombuffer(("#" * 70).join(strands).encode(), np.uint8)
    match_scores = {
        base: np.where(reference == ord(base), 1, -4).astype(np.int32)
        for base in "ACGT"
    }
    gap_costs = np.arange(len(reference) + 1, dtype=np.int32)
    best_score = 0
    scores = insertion_scores = np.full(len(reference) + 1, -64, np.int32)
    for query_base in contig.upper():
        diagonal_scores = np.maximum(scores[:-1], best_score - 64) + match_scores.get(
            query_base, -4
        )
        insertion_scores = np.maximum(insertion_scores, scores - 6) - 1
        scores = np.append(
            insertion_scores[0], np.maximum(insertion_scores[1:], diagonal_scores)
        )
        scores = np.maximum(
            scores, np.maximum.accumulate(scores + gap_costs) - gap_costs - 6
        )
        best_score = max(best_score, int(scores.max()))
    return best_score
