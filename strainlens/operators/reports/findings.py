"""Detect mixed cultures and within-run carryover, and derive and check species labels from sample profiles."""

from pyspark.sql import DataFrame

from strainlens.functions.numbers import array_sum
from strainlens.functions.paths import run_id
from strainlens.operators.relational import add_columns, summarise
from strainlens.operators.reports.profiles import SPECIES
from strainlens.operators.reports.qc_table import get_main_taxa
from strainlens.workspace import checkpointed


def _taxon_label_expr(taxon: str) -> str:
    """Convert a report's space-separated taxon name to the underscore format used in label lists."""
    return f"replace({taxon}, ' ', '_')"


def mixed_cultures(profiles: DataFrame, min_share_denominator: int = 20) -> DataFrame:
    """Return samples where several target species each have at least ``1 / min_share_denominator`` of species reads."""
    samples = add_columns(
        profiles.filter("size(taxa_s) > 1"),
        species_reads=array_sum("taxa_s", "item.reads"),
        leaders="sort_array(transform(taxa_s, t -> struct(-t.reads AS fewer, t.place AS place, t AS entry))).entry",
    )
    entropy_term = "-(item.reads / species_reads) * ln(item.reads / species_reads)"
    return samples.selectExpr(
        "sample_id",
        f"{array_sum('taxa_s', f'int({min_share_denominator}BD * item.reads >= species_reads)')} AS major_taxa",
        "get(leaders, 0).taxon AS first_taxon",
        "get(leaders, 0).reads / species_reads AS first_share",
        "get(leaders, 1).taxon AS second_taxon",
        "get(leaders, 1).reads / species_reads AS second_share",
        f"{array_sum('taxa_s', entropy_term, zero='0D')} AS shannon",
    ).filter("major_taxa > 1")


def detect_carryover(profiles: DataFrame, min_reads: int = 10) -> DataFrame:
    """Find trace species (under 1% of a sample's species reads) that are dominant in another sample of the run.

    Donor samples are aggregated to one row per run and species first, which avoids a pairwise join of samples.
    """
    is_trace = f"reads >= {min_reads} AND 100BD * reads < reads_s"
    shares = profiles.selectExpr(
        "sample_id", f"{run_id('sample_id')} AS run_id", "reads_s", "inline(taxa_s)"
    )
    shares = checkpointed(shares.filter(f"place = 1 OR ({is_trace})"))
    donors = summarise(
        shares.filter("place = 1"),
        ["run_id", "taxon"],
        "count(*) AS donors",
        "min(struct(-reads, sample_id)).sample_id AS top_donor",
        "max(reads) AS donor_reads",
    )
    traces = shares.filter("place > 1").join(donors, ["run_id", "taxon"])
    return traces.selectExpr(
        "sample_id", "taxon", "reads", "donors", "top_donor", "donor_reads"
    )


def build_isolate_labels(profiles: DataFrame, species_refs: DataFrame) -> DataFrame:
    """Return a species label for every 90% isolate, with its reference assembly if the species has one."""
    isolates = get_main_taxa(profiles, [SPECIES]).filter("isolate90")
    labels = isolates.selectExpr(
        "sample_id", f"{_taxon_label_expr('main_taxon')} AS species", "main_pct"
    )
    return labels.join(species_refs, "species", "left").select(
        "sample_id", "species", "main_pct", "assembly"
    )


def label_concordance(profiles: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the samples for each curated label and called species, and how many calls the marker gene confirms."""
    calls = profiles.filter("size(taxa_s) > 0").selectExpr(
        "sample_id",
        f"{_taxon_label_expr('get(taxa_s, 0).taxon')} AS called",
        "get(taxa_s, 0).taxon <=> get(taxa_16s, 0).taxon AS confirmed",
    )
    pair_counts = summarise(
        calls.join(labels.filter("species IS NOT NULL"), "sample_id"),
        ["species AS label", "called"],
        "count(*) AS samples",
        "count_if(confirmed) AS confirmed_16s",
    )
    return pair_counts.selectExpr(
        "label",
        "called",
        "samples",
        "samples / sum(samples) OVER (PARTITION BY label) AS label_share",
        "label = called AS agrees",
        "confirmed_16s",
    )
