"""Laboratory monitoring: run summaries, daily contamination, drift between reruns and the reanalysis worklist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainlens.conventions import CONTAMINANT_DATABASES, DATABASES
from strainlens.functions.numbers import array_sum
from strainlens.functions.paths import run_id
from strainlens.functions.text import sql_literals
from strainlens.functions.times import utc_date
from strainlens.operators.medians import compute_medians
from strainlens.operators.ordering import add_row_numbers
from strainlens.operators.relational import (
    broadcast_if_small,
    summarise,
    total_bytes_expr,
)
from strainlens.operators.reports.loaded import (
    REPORT_KEY,
    IS_USABLE,
    get_chosen_lines,
    filter_known_databases,
    get_usable_lines,
)
from strainlens.operators.reports.profiles import ALL_LISTS
from strainlens.operators.reports.qc_table import STATUS_COLUMNS
from strainlens.workspace import (
    checkpointed,
    checkpoint_with_aggregates,
    repartition_by_keys,
)

_RUN_ID_EXPR = f"{run_id('sample_id')} AS run_id"


def summarise_runs(qc: DataFrame) -> DataFrame:
    """Aggregate QC rows into yield, purity, contamination and reanalysis metrics per sequencing run."""
    needs_reanalysis = " OR ".join(f"{status} != 'OK'" for status in STATUS_COLUMNS)
    metric_columns = (
        "total_reads",
        "isolate95_s",
        "isolate90_s",
        "main_taxon_s",
        "contamination_pct",
    )
    samples = checkpointed(
        qc.selectExpr(_RUN_ID_EXPR, f"{needs_reanalysis} AS faulty", *metric_columns)
    )
    totals = summarise(
        samples,
        ["run_id"],
        "count(*) AS samples",
        "sum(total_reads) AS total_reads",
        "count_if(faulty) AS reanalysis_samples",
        "count_if(isolate95_s) AS isolates95",
        "count_if(isolate90_s) AS isolates90",
        "count(DISTINCT main_taxon_s) AS species_count",
        "max(contamination_pct) AS max_contamination_pct",
    )
    medians = compute_medians(
        samples, ["run_id"], "contamination_pct", "median_contamination_pct"
    )
    return totals.join(medians, "run_id", "left").selectExpr(
        "* EXCEPT (max_contamination_pct)", "max_contamination_pct"
    )


def top_species_per_run(report_lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most abundant species per run and database. Reads are summed per species before ranking."""
    lines = get_chosen_lines(report_lines, "rank_code", "taxon", "clade_fragment")
    species = summarise(
        lines.filter("rank_code = 'S' AND clade_fragment > 0"),
        [_RUN_ID_EXPR, "db", "taxon"],
        "sum(clade_fragment) AS reads",
        "count(DISTINCT sample_id) AS samples",
    )
    return species.selectExpr(
        "run_id",
        "db",
        "row_number() OVER (PARTITION BY run_id, db ORDER BY reads DESC, taxon) AS place",
        "taxon",
        "reads",
        "samples",
        "reads / sum(reads) OVER (PARTITION BY run_id, db) AS share",
    ).filter(f"place <= {top_n}")


def contamination_by_day(
    profiles: DataFrame, report_lines: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compute daily and trailing ``window_days`` mean contamination, dating each sample by its human report."""
    report_times = summarise(
        report_lines.filter("db = 'human'"),
        ["sample_id"],
        "min(struct(path, written_at)).written_at AS written_at",
    )
    daily = summarise(
        profiles.filter("contamination_status = 'OK'").join(report_times, "sample_id"),
        [f"{utc_date('written_at')} AS day"],
        "count(*) AS samples",
        "sum(contamination_pct) AS pct_sum",
    )
    return summarise(
        daily.selectExpr("*", f"explode(sequence(0, {window_days - 1})) AS age"),
        ["date_add(day, age) AS report_day"],
        "sum(samples) FILTER (WHERE age = 0) AS samples",
        "sum(pct_sum / samples) FILTER (WHERE age = 0) AS mean_pct",
        f"sum(samples) AS samples_{window_days}d",
        f"sum(pct_sum) / sum(samples) AS mean_pct_{window_days}d",
    ).filter("samples IS NOT NULL")


def get_repeated_report_lines(
    report_lines: DataFrame, lines_per_partition: int = 250_000
) -> DataFrame:
    """Return the usable lines of samples with several reports against the same database.

    Lines are joined and partitioned by report key, at about ``lines_per_partition`` per partition,
    to avoid skew from control samples with many reports.
    """
    reports = checkpointed(summarise(report_lines, REPORT_KEY, "count(*) AS lines"))
    repeated_keys = summarise(
        reports, ["sample_id", "db"], "count(path) AS reports"
    ).filter("reports > 1")
    repeated = reports.join(repeated_keys, ["sample_id", "db"], "left_semi").toDF(
        "of_sample", "of_db", "of_path", "lines"
    )
    repeated, (line_count, size_bytes) = checkpoint_with_aggregates(
        repeated, "coalesce(sum(lines), 0)", total_bytes_expr(repeated)
    )
    join_condition = F.expr("sample_id = of_sample AND db = of_db AND path <=> of_path")
    repeated_lines = report_lines.filter(IS_USABLE).join(
        broadcast_if_small(repeated, size_bytes), join_condition, "left_semi"
    )
    return repartition_by_keys(
        repeated_lines, *REPORT_KEY, tasks=-(-line_count // lines_per_partition)
    )


def compute_report_drift(report_lines: DataFrame) -> DataFrame:
    """Compare each repeated report with the previous one; an ``overlap`` of 1 means identical taxon composition.

    A control sample can have any number of reports, so this uses distributed row numbering and a
    self-join instead of sorting them all in one window partition.
    """
    lines = get_usable_lines(
        get_repeated_report_lines(report_lines),
        "rank_code",
        "taxon",
        "taxon_fragment",
        "written_at",
    )
    taxon_counts = summarise(
        lines,
        [*REPORT_KEY, "rank_code", "taxon"],
        "sum(taxon_fragment) AS reads",
        "min(written_at) AS written_at",
    )
    reports = summarise(
        taxon_counts,
        REPORT_KEY,
        "sum(reads) AS reads",
        "min(written_at) AS written_at",
        "map_from_entries(collect_list(struct(struct(rank_code, taxon), reads)) FILTER (WHERE reads > 0)) AS mix",
    ).filter("reads > 0")
    numbered_reports = add_row_numbers(
        checkpointed(reports), ["sample_id", "db"], ["written_at", "path"], "turn"
    )
    previous_reports = numbered_reports.selectExpr(
        "sample_id",
        "db",
        "turn + 1 AS turn",
        "path AS previous_path",
        "reads AS previous_reads",
        "mix AS previous_mix",
    )
    # Sum the minimum shares as integer read counts per report before dividing, so identical reports give exactly 1.
    min_share_reads = """map_values(map_zip_with(mix, previous_mix, (entry, this, that) -> struct(
        if(this / reads <= that / previous_reads, this, 0) AS this,
        if(this / reads > that / previous_reads, that, 0) AS that)))"""
    overlap = f"{array_sum('smaller', 'item.this')} / reads + {array_sum('smaller', 'item.that')} / previous_reads"
    return (
        numbered_reports.join(previous_reports, ["sample_id", "db", "turn"])
        .selectExpr("*", f"{min_share_reads} AS smaller")
        .selectExpr(
            *REPORT_KEY,
            "previous_path",
            "reads",
            "previous_reads",
            f"least({overlap}, 1D) AS overlap",
        )
    )


def reanalysis_worklist(report_lines: DataFrame, read_manifest: DataFrame) -> DataFrame:
    """Return the classifications to rerun, with their sample, database, reason and input read file.

    Duplicate lines do not affect any of the checks, so one pre-aggregated pass over the lines is enough.
    """
    is_contaminant = f"db IN ({sql_literals(CONTAMINANT_DATABASES)})"
    is_listed = " OR ".join(entry.condition for entry in ALL_LISTS)
    reports = summarise(
        filter_known_databases(report_lines),
        REPORT_KEY,
        f"max(taxon_fragment) FILTER (WHERE {IS_USABLE}) AS most_reads",
        f"bool_or(if({is_contaminant}, rank_code = 'R', {is_listed})) FILTER (WHERE {IS_USABLE}) AS has_rank",
    )
    status_expr = f"""CASE WHEN most_reads IS NULL THEN 'EMPTY_REPORT'
                       WHEN NOT has_rank THEN if({is_contaminant}, 'NO_ROOT', 'NO_TAXA')
                       WHEN most_reads = 0 THEN 'NO_READS'
                       ELSE 'OK' END"""
    checks = ", ".join(
        f"""struct('{db}' AS db,
                   coalesce(min_by({status_expr}, path) FILTER (WHERE db = '{db}'), 'MISSING_REPORT') AS reason,
                   greatest(count_if(db = '{db}') - 1, 0) AS other_reports)"""
        for db in DATABASES
    )
    samples = summarise(reports, ["sample_id"], f"array({checks}) AS checks")
    read_paths = summarise(
        read_manifest.filter("paired"), ["sample_id"], "min(path) AS reads_path"
    )
    return (
        samples.selectExpr("sample_id", "inline(checks)")
        .filter("reason != 'OK'")
        .join(read_paths, "sample_id", "left")
    )
