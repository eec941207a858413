"""Jobs that build the manifest for each processing step from the files in its input folder.

Each job writes ``manifest`` and ``rejects`` (files whose names contain no sample id) to its output folder
and returns the manifest. A folder with no input files raises an error unless ``allow_empty`` is set.
"""

from pyspark.sql import DataFrame

from strainlens.conventions import ASSEMBLY_SUFFIX, FIRST_MATE_SUFFIXES
from strainlens.operators.catalog import manifests
from strainlens.operators.catalog.references import sample_references
from strainlens.operators.catalog.selection import ALL_SAMPLES, SampleFilter
from strainlens.sources.storage import Storage, require_files
from strainlens.sources.stored import publish
from strainlens.workspace import checkpointed


def _publish_manifest(
    manifest: DataFrame, samples: SampleFilter, output_folder: str
) -> DataFrame:
    entries = checkpointed(manifest)
    return publish(
        output_folder,
        rejects=entries.filter("sample_id IS NULL").selectExpr(
            "path", "'NO_SAMPLE_ID' AS reason"
        ),
        manifest=samples.apply(entries.filter("sample_id IS NOT NULL")),
    )["manifest"]


def write_read_manifest(
    storage: Storage,
    reads_folder: str,
    output_folder: str,
    *,
    subfolders: bool = True,
    samples: SampleFilter = ALL_SAMPLES,
    allow_empty: bool = False,
) -> DataFrame:
    """Write the manifest for screening and assembly."""
    read_files = storage.listing(reads_folder, subfolders)
    if not allow_empty:
        require_files(read_files, FIRST_MATE_SUFFIXES, reads_folder)
    return _publish_manifest(
        manifests.read_manifest(read_files), samples, output_folder
    )


def write_assembly_manifest(
    storage: Storage,
    assembly_folder: str,
    reads_folder: str,
    genome_folder: str,
    output_folder: str,
    *,
    labels: DataFrame,
    species_refs: DataFrame,
    samples: SampleFilter = ALL_SAMPLES,
    allow_empty: bool = False,
) -> DataFrame:
    """Write the manifest for assembly QC. Reads are expected in one subfolder per run."""
    manifest = manifests.assembly_manifest(
        storage.find(assembly_folder, [ASSEMBLY_SUFFIX], allow_empty=allow_empty),
        storage.listing(reads_folder, recursive=True),
        storage.spelling(reads_folder),
        sample_references(labels, species_refs, storage.listing(genome_folder)),
    )
    return _publish_manifest(manifest, samples, output_folder)


def write_variant_manifest(
    storage: Storage,
    reads_folder: str,
    genome_folder: str,
    output_folder: str,
    *,
    labels: DataFrame,
    species_refs: DataFrame,
    subfolders: bool = True,
    samples: SampleFilter = ALL_SAMPLES,
    allow_empty: bool = False,
) -> DataFrame:
    """Write the manifest for variant calling."""
    manifest = manifests.variant_manifest(
        storage.find(
            reads_folder,
            FIRST_MATE_SUFFIXES,
            recursive=subfolders,
            allow_empty=allow_empty,
        ),
        sample_references(labels, species_refs, storage.listing(genome_folder)),
    )
    return _publish_manifest(manifest, samples, output_folder)
