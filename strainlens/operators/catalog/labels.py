"""Sample labels: the species that the laboratory assigns to each sample."""

from pyspark.sql import DataFrame

from strainlens.functions.text import ascii_lower, split_lines, trim_whitespace
from strainlens.operators.relational import add_columns, last_per_key, summarise


def current_labels(sample_labels: DataFrame) -> DataFrame:
    """Return the latest entry for each sample, even if that entry clears its species."""
    return last_per_key(sample_labels, ["sample_id"], "entry_no")


def parse_label_entries(list_files: DataFrame) -> DataFrame:
    """Parse ``sample: species`` lines, keeping the last per sample by modification time, path and line number."""
    lines = list_files.selectExpr(
        "path",
        "modified_at",
        f"posexplode({split_lines('content')}) AS (line_index, line)",
    )
    entries = lines.filter("contains(line, ':')").selectExpr(
        trim_whitespace("substring_index(line, ':', 1)") + " AS sample_id",
        "nullif("
        + trim_whitespace("substr(line, instr(line, ':') + 1)")
        + ", '') AS species",
        "* EXCEPT (line)",
    )
    entries = entries.filter("sample_id != '' AND NOT startswith(sample_id, '#')")
    latest_entries = last_per_key(
        entries, ["sample_id"], "modified_at", "path", "line_index"
    )
    return latest_entries.selectExpr("sample_id", "species", "path AS source_path")


def merge_labels(labels: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert list entries into the stored labels, marking each sample as INSERTED, UPDATED or KEPT."""
    stored = labels.selectExpr(
        "sample_id", "species AS stored_species", "true AS was_stored"
    )
    return stored.join(entries, "sample_id", "full").selectExpr(
        "sample_id",
        "if(source_path IS NULL, stored_species, species) AS species",
        "source_path",
        """CASE WHEN was_stored IS NULL THEN 'INSERTED'
                WHEN source_path IS NULL OR species <=> stored_species THEN 'KEPT'
                ELSE 'UPDATED' END AS outcome""",
    )


def unresolved_labels(labels: DataFrame, species_refs: DataFrame) -> DataFrame:
    """Return labels without a reference genome, suggesting a species where only case or spacing differs."""
    normalised_species = f"replace({ascii_lower(trim_whitespace('species'))}, ' ', '_')"
    suggestions = summarise(
        species_refs,
        [f"{normalised_species} AS spelling"],
        "min(species) AS suggestion",
    )
    unresolved = add_columns(
        labels.join(species_refs, "species", "left_anti"), spelling=normalised_species
    )
    return unresolved.join(suggestions, "spelling", "left").selectExpr(
        "sample_id",
        "list_name",
        "species AS label",
        """CASE WHEN species IS NULL THEN 'NO_LABEL'
                WHEN suggestion IS NULL THEN 'NO_REFERENCE'
                ELSE 'MISSPELT' END AS reason""",
        "suggestion",
    )
