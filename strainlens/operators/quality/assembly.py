"""Parse assembly reports: tab-separated data lines under a header that varies between files."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from strainlens.functions.text import literal, sql_literals, split_lines
from strainlens.operators.relational import first_per_key

# An assembly is evaluated with either paired reads or R2 reads only.
PAIRED, R2_ONLY = KINDS = ("assembly", "assembly_r2")
MATE_KINDS_EXPR = (
    f"if(mate = 2, array({sql_literals(KINDS)}), array({literal(PAIRED)}))"
)

# Maps metric columns to their report and sheet headers, in the laboratory sheet's column order.
HEADERS = {
    "reference_mapped_pct": "Reference mapped (%)",
    "reference_properly_paired_pct": "Reference properly paired (%)",
    "n_contigs": "# contigs",
    "largest_contig": "Largest contig",
    "reference_length": "Reference length",
    "total_aligned_length": "Total aligned length",
    "unaligned_length": "Unaligned length",
    "total_length": "Total length",
    "duplication_ratio": "Duplication ratio",
    "gc_pct": "GC (%)",
    "reference_gc_pct": "Reference GC (%)",
    "genome_fraction_pct": "Genome fraction (%)",
    "n50": "N50",
    "ng50": "NG50",
    "n90": "N90",
    "ng90": "NG90",
    "aun": "auN",
    "aung": "auNG",
    "l50": "L50",
    "lg50": "LG50",
    "l90": "L90",
    "lg90": "LG90",
    "na50": "NA50",
    "nga50": "NGA50",
    "na90": "NA90",
    "nga90": "NGA90",
    "auna": "auNA",
    "aunga": "auNGA",
    "la50": "LA50",
    "lga50": "LGA50",
    "la90": "LA90",
    "lga90": "LGA90",
    "n_misassemblies": "# misassemblies",
    "n_misassembled_contigs": "# misassembled contigs",
    "misassembled_contigs_length": "Misassembled contigs length",
    "n_structural_variations": "# structural variations",
    "n_ns_per_100_kbp": "# N's per 100 kbp",
    "n_mismatches_per_100_kbp": "# mismatches per 100 kbp",
    "n_indels_per_100_kbp": "# indels per 100 kbp",
    "largest_alignment": "Largest alignment",
}
METRICS_SCHEMA = ", ".join(f"{column} string" for column in HEADERS)

_LINES = f"array_remove({split_lines('content')}, '')"
IS_VALID = f"coalesce(array_size({_LINES}) >= 2, false)"


def with_metrics(reports: DataFrame, metrics: Collection[str] = HEADERS) -> DataFrame:
    """Replace ``content`` with metric columns parsed from its first data line, using each report's own header.

    Values remain strings because reports use a dash for inapplicable metrics. Missing and empty values become null.
    """
    lines = reports.selectExpr("* EXCEPT (content)", f"{_LINES} AS lines")
    cells = lines.selectExpr(
        "* EXCEPT (lines)",
        r"split(get(lines, 0), '\t') AS header",
        r"split(get(lines, 1), '\t') AS cells",
    )
    headers_expr = f"array({sql_literals(HEADERS[column] for column in metrics)})"
    selected = cells.selectExpr(
        "* EXCEPT (header, cells)",
        f"transform({headers_expr}, name -> get(cells, int(array_position(header, name)) - 1)) AS picked",
    )
    return selected.selectExpr(
        "* EXCEPT (picked)",
        *(
            f"nullif(picked[{index}], '') AS {column}"
            for index, column in enumerate(metrics)
        ),
    )


def valid_reports(
    quality_reports: DataFrame, kinds: Collection[str] = KINDS
) -> DataFrame:
    """Return the assembly reports that have a header and at least one data line."""
    return quality_reports.filter(f"kind IN ({sql_literals(kinds)}) AND {IS_VALID}")


def get_first_valid_reports(
    quality_reports: DataFrame,
    kinds: Collection[str] = KINDS,
    metrics: Collection[str] = HEADERS,
) -> DataFrame:
    """Return the metrics from the earliest valid report for each sample and kind."""
    earliest = first_per_key(
        valid_reports(quality_reports, kinds),
        ["sample_id", "kind"],
        "written_at",
        "report_id",
    )
    return with_metrics(earliest.select("sample_id", "kind", "content"), metrics)


def report_text_expr(columns: Collection[str]) -> str:
    """Return a SQL expression that formats the metrics in ``columns`` as an assembly report."""
    metrics = [column for column in HEADERS if column in columns]
    header = literal("\t".join(HEADERS[column] for column in metrics))
    cells = ", ".join(
        f"coalesce(string(round({column}, 3)), '-')" for column in metrics
    )
    return rf"concat({header}, '\n', concat_ws('\t', {cells}))"
