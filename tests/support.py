"""Helpers for building small inputs and comparing results. All sequences, names and reports are synthetic."""

import gzip
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strainlens import schemas

_COMPLEMENT = str.maketrans("ACGTacgt", "TGCAtgca")


def at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a UTC timestamp offset from 2024-03-05, chosen so that the first week spans a DST transition."""
    return datetime(2024, 3, 5, tzinfo=UTC) + timedelta(days, **timedelta_kwargs)


def create_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(schema: str, rows) -> DataFrame:
    return SparkSession.active().createDataFrame(
        create_arrow_table(schema, rows), schema
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str = "sample_id") -> dict:
    rows = collect_dicts(df)
    assert len({row[key] for row in rows}) == len(rows), f"{key} repeats"
    return {row[key]: row for row in rows}


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(
        tuple(row.values()) for row in collect_dicts(df.selectExpr(*columns or "*"))
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values, since floats may differ by rounding error."""

    def to_sort_key(value):
        return value.timestamp() if isinstance(value, datetime) else value

    return sorted(
        rows,
        key=lambda row: repr(
            [to_sort_key(value) for value in row if not isinstance(value, float)]
        ),
    )


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: Path) -> None:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in tables_dir.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
        cursor = connection.execute(sql)
        assert df.columns == [column[0] for column in cursor.description]
        assert_same_rows(collect_sorted_tuples(df), cursor.fetchall())


def write_files(directory: Path, files: dict[str, str | bytes]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def list_parquet_files(directory: Path) -> set[str]:
    return set(map(str, directory.rglob("*.parquet")))


def report(*rows: tuple[int, int, str, str]) -> str:
    """Format a taxon report from (clade reads, direct reads, rank, name) tuples."""
    return "".join(
        f"  1.00\t{clade}\t{direct}\t0\t0\t{rank}\t7\t  {name}\n"
        for clade, direct, rank, name in rows
    )


def make_contaminant_report(total_reads: int, contaminant_reads: int) -> str:
    unclassified_reads = total_reads - contaminant_reads
    return report(
        (unclassified_reads, unclassified_reads, "U", "unclassified"),
        (contaminant_reads, contaminant_reads, "R", "root"),
    )


def make_clean_sample_reports(sample: str, species: str = "avium") -> dict[str, str]:
    """Return the four reports for a clean, single-species sample, keyed by file name."""
    reports = {
        "human": make_contaminant_report(1000, 10),
        "fungi": make_contaminant_report(1000, 10),
    }
    reports |= dict.fromkeys(("myco", "16S"), report((50, 50, "S", species)))
    return {f"{sample}_{db}.kreport": text for db, text in reports.items()}


def random_dna(rng: random.Random, length: int) -> str:
    return "".join(rng.choices("ACGT", k=length))


def other_strand(bases: str) -> str:
    return bases.translate(_COMPLEMENT)[::-1]


def substitute_bases(bases: str, *positions: int) -> str:
    mutated = list(bases)
    for position in positions:
        mutated[position] = "ACGTA"["ACGT".find(mutated[position].upper()) + 1]
    return "".join(mutated)


def canonical_kmers(bases: str | None, k: int) -> list[str]:
    kmers = [bases[start : start + k] for start in range(len(bases or "") - k + 1)]
    return [
        min(kmer.upper(), other_strand(kmer.upper()))
        for kmer in kmers
        if set(kmer) <= set("ACGTacgt")
    ]


def generate_tiling_read_pairs(
    genome: str, step: int, fragment: int = 250, read_length: int = 100
) -> list[tuple[str, str]]:
    """Generate error-free read pairs that tile all of ``genome``."""
    starts = sorted({*range(0, len(genome) - fragment, step), len(genome) - fragment})
    return [
        (
            genome[start : start + read_length],
            other_strand(genome[start + fragment - read_length : start + fragment]),
        )
        for start in starts
    ]


def sample_read_pairs(
    rng: random.Random, genome: str, depth: int
) -> list[tuple[str, str]]:
    """Sample error-free read pairs from random fragments of either strand."""
    fragments = []
    for strand in rng.choices(
        [genome, other_strand(genome)], k=depth * len(genome) // 200
    ):
        start = rng.randrange(-150, len(genome) - 100)
        fragments.append(strand[max(start, 0) : start + rng.randint(250, 350)])
    return [(fragment[:100], other_strand(fragment)[:100]) for fragment in fragments]


def add_sequencing_errors(
    rng: random.Random, pairs: list[tuple[str, str]], error_rate: float
) -> list[tuple[str, str]]:
    def add_substitutions(read: str) -> str:
        return "".join(
            rng.choice("ACGT".replace(base, "")) if rng.random() < error_rate else base
            for base in read
        )

    return [
        (add_substitutions(read1), add_substitutions(read2)) for read1, read2 in pairs
    ]


def make_read_pair_rows(
    samples: dict[str, list[tuple[str | None, str | None]]], first_id: int = 0
) -> list[tuple]:
    pairs = [
        (sample, *mates)
        for sample, sample_pairs in samples.items()
        for mates in sample_pairs
    ]
    return [
        (
            pair_id,
            sample,
            f"read{pair_id}",
            read1,
            read1 and "F" * len(read1),
            read2,
            read2 and "F" * len(read2),
        )
        for pair_id, (sample, read1, read2) in enumerate(pairs, first_id)
    ]


def canonicalize_sequence(bases):
    return min(bases, other_strand(bases))


def read_pairs(**samples):
    return create_df(schemas.READ_PAIRS, make_read_pair_rows(samples))


def contigs(**samples):
    rows = [
        (sample, bases) for sample, sequences in samples.items() for bases in sequences
    ]
    return create_df(
        schemas.CONTIGS,
        [
            (contig_id, sample, "piece", bases)
            for contig_id, (sample, bases) in enumerate(rows)
        ],
    )


def make_single_reference_dfs(bases, *samples):
    assembly_rows = [(sample, "A1", "Aa_bb") for sample in samples]
    assemblies_df = create_df(
        "sample_id string, assembly string, reported_species string", assembly_rows
    )
    return assemblies_df, create_df(schemas.GENOMES, [("main", "myco", 1, "A1", bases)])


def make_fastq_files(sample: str, pairs: list[tuple[str, str]]) -> dict[str, bytes]:
    return {
        f"{sample}_{mate}.fq.gz": gzip.compress(
            "".join(
                f"@read{n}/{mate}\n{bases}\n+\n{'F' * len(bases)}\n"
                for n, bases in enumerate(reads)
            ).encode()
        )
        for mate, reads in enumerate(zip(*pairs, strict=True), 1)
    }
