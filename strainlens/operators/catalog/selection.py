"""Select the input files and samples for a pipeline step."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from strainlens.functions.paths import file_name, is_in_folder, strip_extension
from strainlens.functions.text import ends_with, literal, sql_literals
from strainlens.operators.relational import summarise

INCLUDE_ENDING = ".include"
EXCLUDE_ENDING = ".exclude"


@dataclass(frozen=True)
class SampleFilter:
    """Exact sample ids to include and exclude. An empty list is ignored, and exclusion takes precedence."""

    include: Sequence[str] = ()
    exclude: Sequence[str] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the selected samples."""
        if self.include:
            df = df.filter(f"sample_id IN ({sql_literals(self.include)})")
        if self.exclude:
            df = df.filter(f"sample_id NOT IN ({sql_literals(self.exclude)})")
        return df


ALL_SAMPLES = SampleFilter()


class FileSearch(NamedTuple):
    """Criteria for finding files by literal suffix in a folder, optionally including its subfolders."""

    folder: str
    endings: Sequence[str]
    recursive: bool = False

    @property
    def condition(self) -> str:
        """SQL predicate that is true when ``path`` matches this search."""
        return f"({is_in_folder('path', self.folder, self.recursive)} AND {ends_with('path', *self.endings)})"


def search_files(listing: DataFrame, searches: Mapping[str, FileSearch]) -> DataFrame:
    """Run several named searches in one scan of a listing, returning one row per file and matching search."""
    match_exprs = ", ".join(
        f"if({search.condition}, {literal(name)}, NULL)"
        for name, search in searches.items()
    )
    matches = listing.filter(
        " OR ".join(search.condition for search in searches.values())
    )
    return matches.selectExpr(
        f"explode(array({match_exprs})) AS search_name",
        "path",
        f"{file_name('path')} AS file_name",
        "* EXCEPT (path)",
    ).filter("search_name IS NOT NULL")


def apply_run_lists(samples: DataFrame, list_files: DataFrame) -> DataFrame:
    """Assign each sample a ``decision`` from its run's comma-separated ``<run>.include`` and ``<run>.exclude`` files."""
    entries = list_files.filter(
        ends_with("path", INCLUDE_ENDING, EXCLUDE_ENDING)
    ).selectExpr(
        f"{strip_extension(file_name('path'))} AS run_id",
        r"explode(split(translate(content, '\r\n', ''), ',')) AS sample_id",
        f"{ends_with('path', EXCLUDE_ENDING)} AS excludes",
    )
    entries = entries.filter("sample_id != ''")
    sample_flags = summarise(
        entries, ["run_id", "sample_id"], "bool_or(excludes) AS excluded"
    )
    run_flags = summarise(entries, ["run_id"], "bool_or(NOT excludes) AS restricted")
    joined = samples.join(sample_flags, ["run_id", "sample_id"], "left").join(
        run_flags, "run_id", "left"
    )
    return joined.selectExpr(
        "sample_id",
        "run_id",
        """CASE WHEN excluded THEN 'EXCLUDED'
                WHEN excluded IS NULL AND restricted THEN 'NOT_INCLUDED'
                ELSE 'SELECTED' END AS decision""",
    )
