"""Project sample profiles into the classification QC table and its long-format variants."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from strainlens.conventions import TARGET_DATABASE
from strainlens.functions.numbers import format_decimal, round_half_even
from strainlens.functions.text import literal, regex_fullmatch
from strainlens.operators.reports.profiles import (
    ALL_LISTS,
    MARKER_SPECIES,
    TARGET_LISTS,
    TaxonList,
)

# First line of a taxon list: the percentage and the number of reads identified at its rank.
LIST_HEADING = "Идентифицировано: %s%% ридов (%s)."

# Placeholder shown in the sheet when a report must be regenerated.
REANALYSIS = "REANALYSIS"

# Maps QC table columns to their headers in the laboratory's sheet.
SHEET_HEADERS = {
    "sample_id": "id",
    **{
        f"{column}_{entry.key}": header.format(entry.rank_code)
        for entry in TARGET_LISTS
        for column, header in (
            ("main_taxon", "main_species_{}"),
            ("main_pct", "main_{}_%"),
            ("isolate95", "95%_isolate_{}"),
            ("isolate90", "90%_isolate_{}"),
            ("list", "list_{}"),
        )
    },
    "list_16s": "16S_list",
    "contamination_pct": "contamination, %",
    "total_reads": "total_reads",
}

STATUS_COLUMNS = ("contamination_status", "myco_status", "s16_status")
FAULT_STATUSES = (
    "MISSING_REPORT",
    "EMPTY_REPORT",
    "NO_ROOT",
    "NO_READS",
    "NO_TAXA",
    REANALYSIS,
)

QC_SCHEMA = ", ".join(
    [
        "sample_id string",
        *(
            f"main_taxon_{key} string, main_pct_{key} double, isolate95_{key} boolean, isolate90_{key} boolean, "
            f"list_{key} string"
            for key, _, _ in TARGET_LISTS
        ),
        "list_16s string, contamination_pct double, total_reads bigint",
        *(f"{column} string" for column in STATUS_COLUMNS),
    ]
)

# The main columns used to assess a stored QC row.
HEADLINE_COLUMNS = (
    "total_reads",
    "contamination_pct",
    "main_taxon_s",
    "main_pct_s",
    *STATUS_COLUMNS,
)


def _identified_pct_expr(entry: TaxonList) -> str:
    return round_half_even(f"try_divide(reads_{entry.key}, total_reads) * 100", 2)


def _main_taxon_exprs(entry: TaxonList) -> dict[str, str]:
    """Build expressions for the dominant taxon. The isolate flags test its unrounded share (> 95% and >= 90%)."""
    main_taxon = f"get(taxa_{entry.key}, 0)"
    return {
        "main_taxon": f"{main_taxon}.taxon",
        "main_pct": f"{main_taxon}.pct",
        "isolate95": f"coalesce({main_taxon}.ratio > 0.95D, false)",
        "isolate90": f"coalesce({main_taxon}.ratio >= 0.90D, false)",
    }


def _has_list_expr(entry: TaxonList) -> str:
    """Build the predicate for showing a list.

    With zero reads, a marker-gene list still shows its heading, while a target list is omitted.
    """
    return (
        f"reads_{entry.key} > 0"
        if entry.db == TARGET_DATABASE
        else f"reads_{entry.key} IS NOT NULL"
    )


def _list_text_expr(entry: TaxonList, heading: str) -> str:
    reads = f"reads_{entry.key}"
    identified_pct = _identified_pct_expr(entry)
    heading_line = f"format_string({literal(heading)}, {format_decimal(identified_pct, 2)}, {reads})"
    non_zero_taxa = f"filter(taxa_{entry.key}, t -> t.pct != 0)"
    taxon_lines = rf"array_join(transform({non_zero_taxa}, t -> concat(t.taxon, ': ', {format_decimal('t.pct', 2)}, '%')), '\n')"
    return rf"if(total_reads > 0 AND {_has_list_expr(entry)}, concat({heading_line}, '\n\n', {taxon_lines}), NULL)"


def _explode_lists(
    profiles: DataFrame,
    taxon_lists: Sequence[TaxonList],
    build_columns: Callable[[TaxonList], dict[str, str]],
) -> DataFrame:
    def struct_expr(entry: TaxonList) -> str:
        fields = {
            "db": literal(entry.db),
            "rank_code": literal(entry.rank_code),
            **build_columns(entry),
        }
        return f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"

    return profiles.selectExpr(
        "sample_id", f"inline(array({', '.join(map(struct_expr, taxon_lists))}))"
    )


def contamination(profiles: DataFrame) -> DataFrame:
    """Return each sample's total, human and fungal read counts, contamination and share correction factor."""
    return profiles.selectExpr(
        "sample_id",
        "total_reads",
        "human_reads",
        "fungi_reads",
        "contamination_status AS status",
        "contamination_pct",
        "factor",
    )


def get_ranked_lists(
    profiles: DataFrame, taxon_lists: Sequence[TaxonList] = ALL_LISTS
) -> DataFrame:
    """Return one row per sample and listed rank present in its report, with the ranked ``taxa``."""
    return _explode_lists(
        profiles,
        taxon_lists,
        lambda entry: {
            "rank_reads": f"reads_{entry.key}",
            "taxon_count": f"bigint(size(taxa_{entry.key}))",
            "identified_pct": _identified_pct_expr(entry),
            "taxa": f"taxa_{entry.key}",
        },
    ).filter("rank_reads IS NOT NULL")


def get_taxon_shares(
    profiles: DataFrame, taxon_lists: Sequence[TaxonList] = ALL_LISTS
) -> DataFrame:
    """Return one row per sample, listed rank and taxon, with its reads, corrected share and ranking position."""
    taxa = _explode_lists(
        profiles, taxon_lists, lambda entry: {"taxa": f"taxa_{entry.key}"}
    )
    return taxa.selectExpr("sample_id", "db", "rank_code", "inline(taxa)")


def get_main_taxa(
    profiles: DataFrame, taxon_lists: Sequence[TaxonList] = TARGET_LISTS
) -> DataFrame:
    """Return one row per sample and target rank, with the dominant taxon (if any) and the two isolate flags."""
    return _explode_lists(profiles, taxon_lists, _main_taxon_exprs).drop("db")


def format_taxon_lists(profiles: DataFrame, heading: str = LIST_HEADING) -> DataFrame:
    """Format each taxon list as text: a heading, a blank line, and every taxon that does not round to 0%."""
    formatted = _explode_lists(
        profiles,
        ALL_LISTS,
        lambda entry: {
            "list_text": _list_text_expr(entry, heading),
            "shown": _has_list_expr(entry),
        },
    )
    return formatted.filter("shown").drop("shown")


def build_qc_rows(profiles: DataFrame, heading: str = LIST_HEADING) -> DataFrame:
    """Build one wide QC row per sample, matching ``QC_SCHEMA``."""
    rank_columns = [
        f"{value} AS {name}_{entry.key}"
        for entry in TARGET_LISTS
        for name, value in {
            **_main_taxon_exprs(entry),
            "list": _list_text_expr(entry, heading),
        }.items()
    ]
    marker_list = f"{_list_text_expr(MARKER_SPECIES, heading)} AS list_16s"
    return profiles.selectExpr(
        "sample_id",
        *rank_columns,
        marker_list,
        "contamination_pct",
        "total_reads",
        *STATUS_COLUMNS,
    )


def to_sheet_cells(qc: DataFrame) -> DataFrame:
    """Format QC rows as text cells for the sheet, showing REANALYSIS where a report's status is not OK."""

    def value_or_reanalysis(value: str, status: str) -> str:
        return f"if({status} = 'OK', {value}, '{REANALYSIS}')"

    cells = {
        "sample_id": "sample_id",
        "list_16s": value_or_reanalysis("list_16s", "s16_status"),
        "contamination_pct": value_or_reanalysis(
            format_decimal("contamination_pct", 4), "contamination_status"
        ),
        "total_reads": "string(total_reads)",
    }
    for key, _, _ in TARGET_LISTS:
        cells[f"main_pct_{key}"] = format_decimal(f"main_pct_{key}", 4)
        cells |= {
            column: value_or_reanalysis(column, "myco_status")
            for column in (f"main_taxon_{key}", f"list_{key}")
        }
        cells |= {
            flag: f"if({flag}, 'True', 'False')"
            for flag in (f"isolate95_{key}", f"isolate90_{key}")
        }
    return qc.selectExpr(*(f"{cells[name]} AS {name}" for name in SHEET_HEADERS))


def from_sheet_cells(cells: DataFrame) -> DataFrame:
    """Invert ``to_sheet_cells``. The sheet does not record failure reasons, so failed statuses become REANALYSIS."""
    status_sources = dict(
        zip(
            STATUS_COLUMNS,
            ("contamination_pct", "main_taxon_s", "list_16s"),
            strict=True,
        )
    )

    def field_expr(field: StructField) -> str:
        source_column = status_sources.get(field.name, field.name)
        needs_reanalysis = regex_fullmatch(source_column, f"(?:{REANALYSIS})++")
        if field.name in status_sources:
            return f"if({needs_reanalysis}, '{REANALYSIS}', 'OK')"
        return f"try_cast(if({needs_reanalysis}, NULL, nullif({source_column}, '')) AS {field.dataType.simpleString()})"

    return cells.selectExpr(
        *(
            f"{field_expr(field)} AS {field.name}"
            for field in StructType.fromDDL(QC_SCHEMA)
        )
    )
