"""Error correction of raw reads before assembly."""

from functools import partial

from pyspark.sql import DataFrame

from strainlens.jobs.batches import IncrementalBatch
from strainlens.operators.reads.correction import correct_pairs, correction_summary
from strainlens.sources.fastq import write_fastq_pairs
from strainlens.workspace import run_concurrently

READ_CORRECTION_JOB = "read_correction"


def correct_reads(read_pairs: DataFrame, output_folder: str) -> DataFrame:
    """Correct the reads of unprocessed samples, append them to ``corrected`` and return the full table.

    Also writes FASTQ files to ``corrected_fastq`` and correction counts to ``correction_summary``.
    See ``correct_pairs`` for details.
    """
    batch = IncrementalBatch(read_pairs, output_folder, READ_CORRECTION_JOB)
    corrected = batch.add("corrected", correct_pairs(batch.inputs))
    run_concurrently(
        read_pairs.sparkSession,
        partial(write_fastq_pairs, corrected, f"{output_folder}/corrected_fastq"),
        partial(batch.add, "correction_summary", correction_summary(corrected)),
    )
    return batch.finish("corrected")
