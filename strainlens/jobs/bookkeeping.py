"""Jobs that merge manually maintained lists, sheets and attribute updates into stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strainlens.functions.text import literal
from strainlens.operators.catalog import attributes, labels, references, sheets
from strainlens.operators.relational import union_all
from strainlens.sources.partitioned import BucketedTable
from strainlens.sources.sheets import sheet_options
from strainlens.sources.storage import Storage
from strainlens.sources.stored import StoredTable, create_empty_frame
from strainlens.workspace import checkpointed

LABELS_SCHEMA = "sample_id string, species string, source_path string, outcome string"


def read_label_lists(
    storage: Storage, paths: Sequence[str], *, critical: bool = False
) -> DataFrame:
    """Read sample labels from the given list files. Missing files are treated as empty unless ``critical`` is set."""
    entries = labels.parse_label_entries(storage.open_named(paths, critical=critical))
    return checkpointed(entries.selectExpr("*", "source_path AS list_name"))


def read_reference_lists(
    storage: Storage,
    paths: Sequence[str],
    *,
    critical: bool = False,
    species: str | None = None,
) -> DataFrame:
    """Read references from the given list files, optionally filtered to one ``species`` section, which must exist."""
    entries = checkpointed(
        references.parse_reference_lists(storage.open_named(paths, critical=critical))
    )
    if species is None:
        return entries
    section = entries.filter(f"species = {literal(species)}")
    if section.isEmpty():
        raise ValueError(f"No section {species!r} in {', '.join(paths)}")
    return section


def merge_label_entries(
    entries: DataFrame, table_location: str, initial_labels: DataFrame | None = None
) -> DataFrame:
    """Merge list entries into the labels table and return it. A new table is seeded from ``initial_labels``."""
    table = StoredTable(entries.sparkSession, table_location, LABELS_SCHEMA)
    existing = (
        table.read() if initial_labels is None or table.folders() else initial_labels
    )
    table.replace(labels.merge_labels(existing, entries))
    return table.read()


def write_label_list(sample_labels: DataFrame, location: str) -> str:
    """Overwrite a text list of ``sample: species`` lines and return the folder containing its part files."""
    label_list = StoredTable(
        sample_labels.sparkSession, location, "line string", file_format="text"
    )
    return label_list.replace(
        sample_labels.selectExpr("concat(sample_id, ': ', species) AS line")
    )


def open_attribute_store(spark: SparkSession, location: str) -> BucketedTable:
    """Open the table holding the current setting for each key and attribute, bucketed by key."""
    return BucketedTable.at(spark, location, attributes.SETTINGS_SCHEMA, "doc_key")


def merge_attribute_updates(updates: DataFrame, store_location: str) -> DataFrame:
    """Upsert ``updates`` into the attribute store and return it. Only buckets with updated keys are rewritten."""
    store = open_attribute_store(updates.sparkSession, store_location)
    changes = attributes.latest_settings(attributes.extract_settings(updates))
    store.merge(
        changes,
        lambda existing, incoming: attributes.latest_settings(
            existing.unionByName(incoming)
        ),
    )
    return store.read()


def _parse_sheets(sheet_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    cells = checkpointed(sheets.parse_sheet_cells(sheet_files))
    headers = sheets.extract_sheet_headers(cells)
    return headers.filter(f"header != '{sheets.KEY_HEADER}'").select(
        "header"
    ), sheets.get_earliest_records(cells, headers)


def store_sheet_records(
    sheet_files: DataFrame, location: str
) -> tuple[DataFrame, DataFrame]:
    """Append the sheets' new ``headers`` and the first record for each new id, and return both tables.

    Each record stores only its own cells, as a map. This scales better than columns for sheets with thousands of
    headers.
    """
    spark, (incoming_headers, incoming_records) = (
        sheet_files.sparkSession,
        _parse_sheets(sheet_files),
    )
    headers = StoredTable(spark, f"{location}/headers", "header string")
    records = StoredTable(
        spark,
        f"{location}/records",
        "id string, source_path string, cells map<string, string>",
    )
    headers.append(incoming_headers.subtract(headers.read()))
    records.append(
        incoming_records.join(records.read(), sheets.KEY_HEADER, "left_anti")
    )
    return headers.read(), records.read()


def append_sheets(
    sheet_files: DataFrame,
    table_location: str,
    file_format: str = "parquet",
    separator: str = ",",
) -> DataFrame:
    """Append the first record for each new id to the wide table, adding a column per new header. Return the table.

    Each load writes only new rows, and only the columns that they populate or that are new to the table. Existing
    files are never rewritten: schemas are merged on read, and columns missing from a file are read as null.
    """
    options = {"parquet": {"mergeSchema": "true"}, "csv": sheet_options(separator)}
    if file_format not in options:
        raise ValueError(
            f"Unknown table format {file_format!r}; expected one of {', '.join(options)}"
        )
    table = StoredTable(
        sheet_files.sparkSession,
        table_location,
        file_format=file_format,
        options=options[file_format],
    )
    existing, (headers, records) = _read_wide_table(table), _parse_sheets(sheet_files)
    new_records = checkpointed(
        records.join(existing.select(sheets.KEY_HEADER), sheets.KEY_HEADER, "left_anti")
    )

    existing_headers = sheets.get_original_headers(existing)
    new_headers = sorted(_collect_distinct_values(headers) - set(existing_headers))
    used_headers = _collect_distinct_values(
        new_records.selectExpr("explode(map_keys(cells))")
    )
    if new_headers or used_headers:
        table.append(
            sheets.pivot_records(
                new_records,
                [*existing_headers, *new_headers],
                used_headers.union(new_headers),
            )
        )
    return _read_wide_table(table)


def _collect_distinct_values(headers: DataFrame) -> set[str]:
    """Collect the distinct headers. They become a schema, which has to fit in driver memory anyway."""
    return {header for (header,) in headers.distinct().collect()}


def _read_wide_table(table: StoredTable) -> DataFrame:
    """Read the wide table, merging schemas across loads.

    Spark merges Parquet schemas natively, but applies one CSV header to all files in a read, so CSV folders are
    read separately and unioned.
    """
    if not (folders := table.folders()):
        return create_empty_frame(
            table.spark, ", ".join(f"{name} string" for name in sheets.KEY_COLUMNS)
        )
    if table.file_format == "parquet":
        return table.read()
    return union_all(
        table.spark.read.load(folder, "csv", **table.options) for folder in folders
    )
