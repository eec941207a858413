"""Read SAM files into ``ALIGNMENTS`` rows and write those rows back as SAM."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from strainlens.functions import paths
from strainlens.operators.catalog.manifests import read_group
from strainlens.operators.relational import (
    add_columns,
    prepare_lookup,
    summarise,
    union_all,
)
from strainlens.sources.named_files import write_named_files

SAM_ENDING, LIST_ENDING = ".sam", ".sam.list"

# Matches the path suffix of a part file written by ``write_sam``.
_PART_FILE_PATTERN = r"parts-[0-9a-f]{32}/[0-9a-f]{32}\.\d+\.sam$"

_RECORD_LINE = r"""concat_ws('\t',
    read_name, string(flag), coalesce(contig, '*'), string(coalesce(pos, 0)), string(mapq), coalesce(cigar, '*'),
    if(mate_contig = contig, '=', coalesce(mate_contig, '*')), string(coalesce(mate_pos, 0)), string(coalesce(tlen, 0)),
    if(bases != '', bases, '*'), if(bases != '' AND length(quals) = length(bases), quals, '*'), 'RG:Z:' || sample_id)"""


def read_sam(spark: SparkSession, folder: str) -> DataFrame:
    """Read all SAM files under ``folder``, split across tasks by byte range.

    The sample ID is the record's read group, falling back to the file stem. Missing values become null. A record
    without a numeric flag and mapping quality is malformed and fails the job. Part files written by
    ``write_sam`` are included only if a ``.sam.list`` manifest references them.
    """
    lines, manifests = (
        spark.read.text(folder, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}")
        for suffix in (SAM_ENDING, LIST_ENDING)
    )
    records = lines.filter("value != '' AND NOT startswith(value, '@')").selectExpr(
        r"split(value, '\t', 12) AS field",
        f"{paths.stem(paths.SCANNED_FILE_NAME)} AS stem",
        f"regexp_extract(_metadata.file_path, r'{_PART_FILE_PATTERN}', 0) AS part",
    )
    active_parts = prepare_lookup(manifests.toDF("part").union(spark.sql("SELECT ''")))
    records = records.join(active_parts, "part", "left_semi")
    return records.selectExpr(
        "monotonically_increasing_id() AS aln_id",
        r"coalesce(nullif(regexp_extract(get(field, 11), r'(?:^|\t)RG:Z:([^\t]+)'), ''), stem) AS sample_id",
        "field[0] AS read_name",
        f"{_required_integer_expr(1)} AS flag",
        "nullif(get(field, 2), '*') AS contig",
        "nullif(try_cast(get(field, 3) AS int), 0) AS pos",
        f"{_required_integer_expr(4)} AS mapq",
        "nullif(get(field, 5), '*') AS cigar",
        "nullif(get(field, if(get(field, 6) = '=', 2, 6)), '*') AS mate_contig",
        "nullif(try_cast(get(field, 7) AS int), 0) AS mate_pos",
        "try_cast(get(field, 8) AS int) AS tlen",
        "nullif(get(field, 9), '*') AS bases",
        "nullif(get(field, 10), '*') AS quals",
    )


def _required_integer_expr(index: int) -> str:
    error_expr = "raise_error('No SAM record in ' || stem || ': ' || field[0])"
    return f"coalesce(try_cast(get(field, {index}) AS int), {error_expr})"


def write_sam(
    records: DataFrame,
    sample_contigs: DataFrame,
    folder: str,
    records_per_file: int = 2_000_000,
) -> int:
    """Write each sample's records with a header containing its read group, and return the part file count.

    ``sample_contigs`` provides the ``contig`` and ``contig_length`` of each sample's reference. Regardless of size,
    each sample gets a ``<sample>.sam.list`` manifest of its parts: standalone SAM files that keep mates
    together. The manifest is committed last, so rewriting a sample replaces all of its parts at once.
    """
    part_counts = prepare_lookup(
        summarise(
            records, ["sample_id"], f"ceil(count(*) / {records_per_file}) AS parts"
        )
    )
    contig_line = r"concat('@SQ\tSN:', contig, '\tLN:', contig_length)"
    header = union_all(
        [
            part_counts.selectExpr(
                "sample_id", "1 AS section", r"'@HD\tVN:1.6\tSO:unsorted' AS text"
            ),
            sample_contigs.selectExpr(
                "sample_id", "2 AS section", f"{contig_line} AS text"
            ),
            part_counts.selectExpr(
                "sample_id", "3 AS section", read_group("sample_id", "\t") + " AS text"
            ),
        ]
    )
    body = records.selectExpr(
        "sample_id", "4 AS section", f"{_RECORD_LINE} AS text", "read_name"
    )
    lines = union_all(
        [
            header.join(part_counts, "sample_id").selectExpr(
                "*", "explode(sequence(1, parts)) AS part"
            ),
            add_columns(
                body.join(part_counts, "sample_id"),
                part="pmod(xxhash64(read_name), parts) + 1",
            ),
        ]
    )
    name_expr = f"concat(md5(sample_id), '.', part, '{SAM_ENDING}')"
    parts_dir = f"parts-{uuid.uuid4().hex}"
    num_parts = write_named_files(
        add_columns(lines, file_name=name_expr),
        f"{folder}/{parts_dir}",
        "section",
        "text",
    )
    manifest_entries = add_columns(
        part_counts, part="explode(sequence(1, parts))"
    ).selectExpr(
        f"sample_id || '{LIST_ENDING}' AS file_name",
        "part",
        f"'{parts_dir}/' || {name_expr} AS text",
    )
    write_named_files(manifest_entries, folder, "part")
    return num_parts
