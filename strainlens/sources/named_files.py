"""A sink for per-sample text files with the exact file names that downstream tools expect."""

import uuid
from collections.abc import Iterator
from contextlib import suppress
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strainlens.functions.batches import flag_run_starts
from strainlens.functions.letters import Letters
from strainlens.sources import filesystem
from strainlens.sources.filesystem import TaskFileSystems
from strainlens.sources.stored import StoredTable

IS_VALID_FILE_NAME = (
    r"(octet_length(file_name) <= 255 AND NOT file_name RLIKE r'[/\x00]|\A\.{0,2}\z')"
)


def write_named_files(lines: DataFrame, folder: str, *sort_columns: str) -> int:
    """Write each row's ``text`` to the file given by ``file_name``, and return the number of files written.

    Executors stream each file, ordered by ``sort_columns``, to a hidden temporary path and rename it on
    completion, so failed tasks and reruns leave no partial or duplicate output. Each file is written by a single
    task, so callers must bound its size: by the taxonomy, by a genome, or by splitting it into parts.

    Files ending in ``.gz`` are gzip-compressed.
    File names are never sanitised because they encode the sample ID. Invalid names (e.g. too long or containing
    a slash) are skipped and recorded in the ``_rejects`` table under ``folder``.
    """
    destination = filesystem.to_absolute_location(lines.sparkSession, folder).rstrip(
        "/"
    )
    filesystems = TaskFileSystems.of(lines.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystems.resolve(destination)
        with suppress(FileExistsError):
            fs.create_dir(root)
        written_flags = []
        for (name, is_valid), chunks in groupby(
            _iter_file_chunks(batches), itemgetter(0, 1)
        ):
            written_flags.append(is_valid)
            if is_valid:
                temp_path = f"{root}/.{uuid.uuid4().hex}.unfinished"
                with fs.open_output_stream(
                    temp_path, "gzip" if name.endswith(".gz") else None
                ) as stream:
                    stream.writelines(content for _, _, content in chunks)
                fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"written": pa.array(written_flags, pa.bool_())})

    sorted_lines = lines.repartition("file_name").sortWithinPartitions(
        "file_name", *sort_columns
    )
    output_lines = sorted_lines.selectExpr(
        "file_name", f"{IS_VALID_FILE_NAME} AS is_possible", r"text || '\n' AS text"
    )
    write_results = output_lines.mapInArrow(write_partition, "written boolean")
    written_count, rejected_count = write_results.selectExpr(
        "count_if(written)", "count_if(NOT written)"
    ).first()
    if rejected_count:
        rejects = StoredTable(
            lines.sparkSession, f"{folder}/_rejects", "file_name string"
        )
        rejects.append(
            lines.filter(f"NOT {IS_VALID_FILE_NAME}")
            .select("file_name")
            .subtract(rejects.read())
        )
    return written_count


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bool, np.ndarray]]:
    """Yield ``(file_name, is_valid, bytes)`` for each run of consecutive lines belonging to the same file."""
    for batch in filter(len, batches):
        run_starts = np.flatnonzero(flag_run_starts(batch, ["file_name"]))
        text = Letters.of(batch["text"])
        file_columns = (
            batch.select(["file_name", "is_possible"])
            .take(run_starts)
            .to_pydict()
            .values()
        )
        yield from zip(
            *file_columns,
            np.split(text.data, text.offsets[run_starts[1:]]),
            strict=True,
        )
