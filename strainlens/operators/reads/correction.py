"""Reference-free sequencing error correction using each sample's k-mer spectrum."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strainlens.functions import mending
from strainlens.functions.batches import append_columns
from strainlens.functions.letters import BASE_LETTERS, Letters, slice_batches
from strainlens.functions.spectra import Spectrum
from strainlens.functions.text import ascii_upper
from strainlens.operators.lanes import BatchTransform, map_with_lookup_tables
from strainlens.operators.reads.quality import mates
from strainlens.operators.reads.spectrum import holder_spectrum
from strainlens.operators.relational import add_columns, summarise


def correct_pairs(read_pairs: DataFrame, max_substitutions: int = 5) -> DataFrame:
    """Uppercase and error-correct all pairs, adding per-mate substitution counts as ``changes1`` and ``changes2``.

    A mate is corrected if it has a 21-mer found in no other read of its sample, and at most ``max_substitutions``
    substitutions leave only 21-mers supported by at least five distinct reads. K-mers shared by two reads never trigger
    a correction, which preserves minor clones. However, if fewer than five reads support a clone's variant, it is lost
    from those that also contain an error. Adapters, contaminant reads, low-coverage regions and non-ASCII text are
    left unchanged.
    """

    def build_corrector(shards: pa.RecordBatch) -> BatchTransform:
        return partial(
            _correct_batch,
            Spectrum.of(shards, both_strands_of=mending.K),
            max_substitutions,
        )

    pairs = add_columns(
        read_pairs, bases1=ascii_upper("bases1"), bases2=ascii_upper("bases2")
    )
    spectrum = holder_spectrum(mates(read_pairs), mending.K, mending.CONFIRMED)
    schema = f"{pairs.schema.toNullable().toDDL()}, changes1 int, changes2 int"
    return map_with_lookup_tables(pairs, spectrum, "sample_id", build_corrector, schema)


def _correct_batch(
    spectrum: Spectrum, max_substitutions: int, pairs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches([pairs], "bases1"):
        columns = {}
        for mate in (1, 2):
            reads = Letters.of(batch[f"bases{mate}"])
            codes = mending.correct_read_codes(reads, spectrum, max_substitutions)
            is_changed = codes != reads.codes()
            corrected = Letters(
                np.where(is_changed, BASE_LETTERS[codes], reads.data), reads.offsets
            ).as_array()
            columns[f"bases{mate}"] = pc.if_else(
                batch[f"bases{mate}"].is_valid(), corrected, None
            )
            columns[f"changes{mate}"] = reads.row_sums(is_changed).astype(np.int32)
        yield append_columns(batch, **columns)


def explode_corrected_mates(corrected_pairs: DataFrame) -> DataFrame:
    """Return one row per non-null ``mate``, with its ``bases`` and ``changes``."""
    stack_expr = (
        "stack(2, 1, bases1, changes1, 2, bases2, changes2) AS (mate, bases, changes)"
    )
    non_null_mates = corrected_pairs.selectExpr(
        "pair_id", "sample_id", stack_expr
    ).filter("bases IS NOT NULL")
    return non_null_mates.select("pair_id", "mate", "sample_id", "bases", "changes")


def correction_summary(corrected_pairs: DataFrame) -> DataFrame:
    """Count total and corrected mates and bases per sample."""
    return summarise(
        explode_corrected_mates(corrected_pairs),
        ["sample_id"],
        "count(*) AS mates",
        "count_if(changes > 0) AS changed_mates",
        "sum(length(bases)) AS letters",
        "sum(changes) AS changed_letters",
    )
