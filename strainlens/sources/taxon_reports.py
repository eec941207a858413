"""Write taxon reports in the eight-field format that classification QC reads."""

from pyspark.sql import DataFrame

from strainlens.operators.catalog.manifests import report_name_expr
from strainlens.sources.named_files import write_named_files


def write_taxon_reports(lines: DataFrame, folder: str) -> int:
    """Write one file per sample and database and return the number of files written.

    Reads are matched on full k-mers, so the two minimizer fields hold k-mer counts.
    """
    line_expr = r"""format_string('%6.2f\t%s\t%s\t%s\t%s\t%s\t%s\t%s%s', percentage, clade_fragment, taxon_fragment,
                             taxon_minimizers, est_taxon_minimizers, rank_code, tax_id,
                             repeat('  ', depth), translate(name, '\t\r\n', '   '))"""
    formatted = lines.selectExpr(
        f"{report_name_expr('sample_id', 'db')} AS file_name",
        "line_no",
        f"{line_expr} AS text",
    )
    return write_named_files(formatted, folder, "line_no")
