"""SQL expressions for parsing file paths and extracting laboratory IDs."""

from strainlens.conventions import FASTQ_SUFFIXES
from strainlens.functions.text import literal

# Source file name of a row in a file scan. Spark URL-encodes it, except for plus signs.
SCANNED_FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"


def with_trailing_slash(folder: str) -> str:
    """Return ``folder`` with exactly one trailing slash. An empty string, which matches any location, stays empty."""
    return folder.rstrip("/") + "/" if folder else ""


def is_in_folder(path: str, folder: str, recursive: bool = False) -> str:
    """Check whether ``path`` is directly in ``folder`` or, if ``recursive``, at any depth below it."""
    prefix = with_trailing_slash(folder)
    has_prefix = f"startswith({path}, {literal(prefix)})"
    return (
        has_prefix
        if recursive
        else f"({has_prefix} AND NOT contains(substr({path}, {len(prefix) + 1}), '/'))"
    )


def file_name(path: str) -> str:
    """Return the part of ``path`` after the last slash."""
    return f"substring_index({path}, '/', -1)"


def stem(name: str) -> str:
    """Return the file name up to its first dot."""
    return f"substring_index({name}, '.', 1)"


def strip_extension(name: str) -> str:
    """Remove the last extension from a file name."""
    return rf"regexp_replace({name}, r'\.[^.]*\z', '')"


def run_id(name: str) -> str:
    """Extract the sequencing run ID: the first underscore-separated token of a stem or sample ID."""
    return f"substring_index({name}, '_', 1)"


def sample_id(name: str) -> str:
    """Extract the sample ID, ``<run>_<specimen>``, from a stem's first two tokens; null if it has only one."""
    return f"if(contains({name}, '_'), substring_index({name}, '_', 2), NULL)"


def sample_id_from_file_name(name: str) -> str:
    """Extract the sample ID from a result file name, using the whole stem if it is not a laboratory ID."""
    return f"substring_index({stem(name)}, '_', 2)"


def second_mate_path(path: str) -> str:
    """Derive the second-mate file's path or name from that of the first mate."""
    for suffix in FASTQ_SUFFIXES:
        path = f"replace({path}, '_1{suffix}', '_2{suffix}')"
    return path


def mate_pair_glob(path: str) -> str:
    """Build a glob pattern matching both mate files from the first-mate path."""
    for suffix in FASTQ_SUFFIXES:
        path = f"replace({path}, '_1{suffix}', '')"
    return f"concat({path}, '*')"
