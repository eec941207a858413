"""Build sample profiles: one nested row per sample with all of its classification QC data.

A profile has the sample's read total, contamination and report statuses, and for each taxon list
``reads_<key>`` (the reads at that rank) and ``taxa_<key>`` (its ranked taxa). Lines are aggregated per
taxon before being collected into arrays, so row size is bounded by the taxonomy rather than the line count.
The QC table and the long-format taxon tables are projections of the profiles and need no further shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from strainlens.conventions import (
    CONTAMINANT_DATABASES,
    DATABASES,
    MARKER_DATABASE,
    TARGET_DATABASE,
)
from strainlens.functions.numbers import round_half_even
from strainlens.operators.relational import add_columns, summarise
from strainlens.operators.reports import files, loaded


class TaxonList(NamedTuple):
    """A database and taxonomic rank whose taxa are ranked. ``key`` is the suffix of its column names."""

    key: str
    db: str
    rank_code: str

    @property
    def condition(self) -> str:
        """SQL predicate for the lines in this list. Rank codes match exactly, so S2 does not match S."""
        return f"(db = '{self.db}' AND rank_code = '{self.rank_code}')"


COMPLEXES = TaxonList("g1", TARGET_DATABASE, "G1")
SPECIES = TaxonList("s", TARGET_DATABASE, "S")
SUBSPECIES = TaxonList("s1", TARGET_DATABASE, "S1")
MARKER_SPECIES = TaxonList("16s", MARKER_DATABASE, "S")
TARGET_LISTS = (COMPLEXES, SPECIES, SUBSPECIES)
ALL_LISTS = (*TARGET_LISTS, MARKER_SPECIES)

# Shares are scaled by this when contamination is unknown, so that such a sample is never classified as pure.
UNKNOWN_CONTAMINATION_FACTOR = 0.01


def build_from_loaded_lines(
    report_lines: DataFrame, taxon_lists: Sequence[TaxonList] = ALL_LISTS
) -> DataFrame:
    """Build profiles from loaded report lines, using the chosen report for each sample and database."""
    lines = loaded.deduplicate_lines(report_lines, *_line_columns(taxon_lists))
    return _build_profiles(
        loaded.filter_to_chosen_reports(lines, report_lines), taxon_lists
    )


def build_from_files(chosen_files: DataFrame) -> DataFrame:
    """Build profiles from files with ``content``. Expects at most one file per sample and database."""
    return build_from_lines(
        add_columns(files.parse_lines(chosen_files), usable="fault IS NULL")
    )


def build_from_lines(lines: DataFrame) -> DataFrame:
    """Build profiles from distinct lines, ``usable`` or not. Expects at most one report per sample and database."""
    return _build_profiles(
        lines.selectExpr("sample_id", "db", *_line_columns(ALL_LISTS)), ALL_LISTS
    )


def _line_columns(taxon_lists: Sequence[TaxonList]) -> list[str]:
    """Return the per-line column expressions needed to build a profile.

    Most lines have no direct reads and only show that their report, or a listed rank, is not empty.
    Their other columns are set to null, so they deduplicate to a few rows before the shuffle.
    """
    is_listed = f"usable AND ({' OR '.join(['false', *(entry.condition for entry in taxon_lists)])})"
    return [
        "if(usable AND (taxon_fragment > 0 OR rank_code = 'R'), line_no, NULL) AS line_no",
        "if(usable, taxon_fragment, NULL) AS taxon_fragment",
        "if(usable AND rank_code = 'R', clade_fragment, NULL) AS root_reads",
        f"if({is_listed}, rank_code, NULL) AS rank_code",
        f"if({is_listed} AND taxon_fragment > 0, taxon, NULL) AS taxon",
    ]


def _build_profiles(lines: DataFrame, taxon_lists: Sequence[TaxonList]) -> DataFrame:
    # For duplicate taxon names within a rank, use the last line's count and the first line's position.
    taxon_counts = summarise(
        lines,
        ["sample_id", "db", "rank_code", "taxon"],
        "count(taxon_fragment) AS line_count",
        "sum(taxon_fragment) AS direct_reads",
        "min_by(root_reads, if(root_reads IS NULL, NULL, line_no)) AS root_reads",
        "max_by(taxon_fragment, line_no) AS reads",
        "min(line_no) AS first_line",
    )
    samples = _with_contamination(_aggregate_by_sample(taxon_counts, taxon_lists))
    return samples.selectExpr(
        "sample_id",
        "total_reads",
        "human_reads",
        "fungi_reads",
        "contamination_status",
        "contamination_pct",
        "factor",
        f"{_taxa_status_expr(TARGET_DATABASE)} AS myco_status",
        f"{_taxa_status_expr(MARKER_DATABASE)} AS s16_status",
        *(f"reads_{entry.key}" for entry in taxon_lists),
        *(f"{_ranked_taxa_expr(entry)} AS taxa_{entry.key}" for entry in taxon_lists),
    )


def _aggregate_by_sample(
    taxon_counts: DataFrame, taxon_lists: Sequence[TaxonList]
) -> DataFrame:
    agg_exprs = []
    for db in DATABASES:
        agg_exprs.append(f"sum(line_count) FILTER (WHERE db = '{db}') AS lines_in_{db}")
        agg_exprs.append(
            f"sum(direct_reads) FILTER (WHERE db = '{db}') AS reads_in_{db}"
        )
    for db in CONTAMINANT_DATABASES:
        agg_exprs.append(f"max(root_reads) FILTER (WHERE db = '{db}') AS {db}_reads")
    for db in (TARGET_DATABASE, MARKER_DATABASE):
        agg_exprs.append(
            f"count(rank_code) FILTER (WHERE db = '{db}') AS listed_in_{db}"
        )
    for entry in taxon_lists:
        agg_exprs.append(
            f"sum(direct_reads) FILTER (WHERE {entry.condition}) AS reads_{entry.key}"
        )
        agg_exprs.append(
            f"""collect_list(struct(taxon, reads, first_line))
                FILTER (WHERE {entry.condition} AND taxon IS NOT NULL) AS taxa_{entry.key}"""
        )
    return summarise(taxon_counts, ["sample_id"], *agg_exprs)


def _with_contamination(samples: DataFrame) -> DataFrame:
    non_zero_totals = ", ".join(f"nullif(reads_in_{db}, 0)" for db in DATABASES)
    with_totals = add_columns(samples, total_reads=f"coalesce({non_zero_totals}, 0)")
    with_status = add_columns(
        with_totals,
        contamination_status="""CASE WHEN lines_in_human IS NULL OR lines_in_fungi IS NULL THEN 'MISSING_REPORT'
                                     WHEN lines_in_human = 0 OR lines_in_fungi = 0 THEN 'EMPTY_REPORT'
                                     WHEN human_reads IS NULL OR fungi_reads IS NULL THEN 'NO_ROOT'
                                     WHEN total_reads = 0 THEN 'NO_READS'
                                     ELSE 'OK' END""",
        contamination=round_half_even(
            "try_divide(double(human_reads) + fungi_reads, total_reads)", 6
        ),
    )
    return add_columns(
        with_status,
        contamination_pct="contamination * 100",
        factor=f"coalesce(1 - contamination, {UNKNOWN_CONTAMINATION_FACTOR}D)",
    )


def _taxa_status_expr(db: str) -> str:
    return f"""CASE WHEN lines_in_{db} IS NULL THEN 'MISSING_REPORT'
                    WHEN lines_in_{db} = 0 THEN 'EMPTY_REPORT'
                    WHEN listed_in_{db} = 0 THEN 'NO_TAXA'
                    ELSE 'OK' END"""


def _ranked_taxa_expr(entry: TaxonList) -> str:
    """Build an expression that ranks the list's taxa by descending corrected share, breaking ties by report order."""
    sorted_taxa = f"""sort_array(transform(taxa_{entry.key}, t -> struct(
        -(t.reads * factor / reads_{entry.key}) AS negated, t.first_line AS first_line,
        t.taxon AS taxon, t.reads AS reads)))"""
    return f"""transform({sorted_taxa}, (t, i) -> struct(
        t.taxon AS taxon, t.reads AS reads, -t.negated AS ratio,
        {round_half_even('-t.negated * 100', 2)} AS pct, i + 1 AS place))"""
