"""Read and write paired, gzipped FASTQ files as ``READ_PAIRS`` rows."""

import io
from collections.abc import Iterator
from functools import partial
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strainlens.conventions import FIRST_MATE_SUFFIXES
from strainlens.operators.catalog.manifests import read_manifest
from strainlens.operators.catalog.selection import ALL_SAMPLES, SampleFilter
from strainlens.operators.reads.quality import mates
from strainlens.operators.relational import add_columns, prepare_lookup, summarise
from strainlens.sources.filesystem import TaskFileSystems
from strainlens.sources.named_files import write_named_files
from strainlens.sources.storage import FileSystemStorage, require_files
from strainlens.workspace import staged, get_partition_count

_RECORDS_PER_BATCH = 10_000
_BLOCK_LETTERS = 1 << 22
_MATE_SCHEMA = pa.schema(
    {"name": pa.string(), "bases": pa.string(), "quals": pa.string()}
)
_PAIR_COLUMNS = [
    "sample_id",
    *(f"{name}{mate}" for mate in (1, 2) for name in _MATE_SCHEMA.names),
]


def find_read_files(
    storage: FileSystemStorage,
    folder: str,
    *,
    subfolders: bool = True,
    samples: SampleFilter = ALL_SAMPLES,
) -> DataFrame:
    """Return the read manifest for the selected samples. ``folder`` must contain at least one read file."""
    files = storage.listing(folder, subfolders)
    require_files(files, FIRST_MATE_SUFFIXES, folder)
    return samples.apply(read_manifest(files).filter("sample_id IS NOT NULL"))


def read_fastq_pairs(manifest: DataFrame) -> DataFrame:
    """Load read pairs from the files in a manifest. Mate 2 is null where the second file is missing or shorter.

    Gzip is not splittable, so one task streams both files of a pair in lockstep, which pairs the mates without
    a shuffle. The rows are staged as Parquet so that a large sample can then be processed in parallel.
    """
    files = manifest.selectExpr(
        "sample_id", "path", "if(paired, mate_path, NULL) AS mate_path"
    )
    schema = ", ".join(f"{name} string" for name in _PAIR_COLUMNS)
    read_partition = partial(_read_file_pairs, TaskFileSystems.of(files.sparkSession))
    records = files.repartition(get_partition_count(files.sparkSession)).mapInArrow(
        read_partition, schema
    )
    pairs = records.selectExpr(
        "monotonically_increasing_id() AS pair_id",
        "sample_id",
        r"regexp_extract(coalesce(name1, name2), r'^@?(\S*?)(?:/[12])?(?:\s|$)') AS read_name",
        *(f"{name}{mate}" for mate in (1, 2) for name in ("bases", "quals")),
    )
    return staged(pairs)


def write_fastq_pairs(
    read_pairs: DataFrame, folder: str, pairs_per_file: int = 1_000_000
) -> int:
    """Write each sample as one or more ``<sample>_part<n>_1.fq.gz`` and ``_2`` pairs, and return the file count.

    Both files of a part list pairs in the same order, so a missing mate is written as an empty record. Quality
    strings that do not match the sequence length are replaced with the minimum score.
    """
    part_counts = prepare_lookup(
        summarise(
            read_pairs, ["sample_id"], f"ceil(count(*) / {pairs_per_file:d}) AS parts"
        )
    )
    sharded_pairs = add_columns(
        read_pairs.join(part_counts, "sample_id"),
        part="1 + pmod(xxhash64(read_name, bases1, bases2), parts)",
    )
    quals_expr = "if(length(quals) = length(bases), quals, repeat('!', length(bases)))"
    records = (
        mates(sharded_pairs)
        .fillna("", ["bases"])
        .selectExpr(
            "concat(sample_id, '_part', part, '_', mate, '.fq.gz') AS file_name",
            "pair_id",
            rf"concat('@', read_name, '/', mate, '\n', bases, '\n+\n', {quals_expr}) AS text",
        )
    )
    return write_named_files(records, folder, "pair_id")


def _read_file_pairs(
    filesystems: TaskFileSystems, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    empty_batch = pa.RecordBatch.from_pylist([], _MATE_SCHEMA)
    for file_pair in (row for batch in batches for row in batch.to_pylist()):
        r1_batches = _read_records(filesystems, file_pair["path"])
        r2_batches = (
            _read_records(filesystems, file_pair["mate_path"])
            if file_pair["mate_path"]
            else ()
        )
        for batch_pair in zip_longest(r1_batches, r2_batches, fillvalue=empty_batch):
            num_rows = max(map(len, batch_pair))
            columns = [
                column for mate_batch in batch_pair for column in mate_batch.columns
            ]
            padded = [
                pa.concat_arrays(
                    [column, pa.nulls(num_rows - len(column), pa.string())]
                )
                for column in columns
            ]
            yield pa.record_batch(
                [pa.repeat(file_pair["sample_id"], num_rows), *padded],
                names=_PAIR_COLUMNS,
            )


def _read_records(
    filesystems: TaskFileSystems, location: str
) -> Iterator[pa.RecordBatch]:
    fs, path = filesystems.resolve(location)
    lines = pa.array([], pa.string())
    with io.TextIOWrapper(fs.open_input_stream(path), "utf-8", "replace") as stream:
        while block := stream.read(_BLOCK_LETTERS) + stream.readline():
            lines = pa.concat_arrays(
                [lines, pc.split_pattern([block.removesuffix("\n")], "\n").flatten()]
            )
            while len(lines) >= 4 * _RECORDS_PER_BATCH:
                yield _parse_records(lines, _RECORDS_PER_BATCH)
                lines = lines[4 * _RECORDS_PER_BATCH :]
    if "".join(lines[len(lines) - len(lines) % 4 :].to_pylist()).strip():
        raise ValueError(f"{location} ends in the middle of a record")
    yield _parse_records(lines, len(lines) // 4)


def _parse_records(lines: pa.Array, num_records: int) -> pa.RecordBatch:
    return pa.record_batch(
        [lines.take(4 * np.arange(num_records) + offset) for offset in (0, 1, 3)],
        schema=_MATE_SCHEMA,
    )
