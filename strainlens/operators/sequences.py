"""Split a DataFrame's ``bases`` into tiles and k-mers, so that no downstream step handles a whole sequence."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from strainlens.functions.batches import append_columns
from strainlens.functions.dna import PADDING_CHAR, mask_non_ascii
from strainlens.functions.letters import Letters, slice_batches
from strainlens.functions.packing import BASES_PER_WORD, Kmers
from strainlens.operators.relational import add_columns, prepare_lookup, union_all
from strainlens.workspace import checkpoint_with_aggregates, repartition_by_keys

_KMER_TILE, _SMALLEST_TILE = 4096, 256


def tiles(sequences: DataFrame, size: int, overlap: int = 0) -> DataFrame:
    """Split sequences into one row per zero-based ``tile``, holding ``size`` bases plus the next ``overlap`` bases.

    A regex splits each sequence in a single pass; ``substr`` would rescan from the start for every tile.
    """
    pattern = f"(?s)(?=(.{{1,{size + overlap}}}+)).{{1,{size}}}+"
    return sequences.selectExpr(
        "* EXCEPT (bases)",
        f"posexplode(regexp_extract_all(bases, '{pattern}')) AS (tile, bases)",
    )


class SubsequenceLookup:
    """Looks up subsequences of at most ``max_length`` bases for ``rows`` with a single equi-join on tiles.

    Tiles overlap by their own size, so a subsequence always fits within one tile. Each row uses the smallest
    sufficient tile size, so one long subsequence does not increase the tile size for other rows.
    """

    def __init__(self, rows: DataFrame, max_length: str) -> None:
        with_tile_size = add_columns(
            rows,
            tile_size=f"shiftleft(1, length(bin(greatest({max_length}, {_SMALLEST_TILE}) - 1)))",
        )
        self._rows, (self._tile_sizes,) = checkpoint_with_aggregates(
            with_tile_size, "coalesce(bit_or(tile_size), 1)"
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows with all subsequence columns fetched so far."""
        return self._rows.drop("tile_size")

    def fetch(
        self,
        output_column: str,
        sequences: DataFrame,
        join_keys: Sequence[str],
        start: str,
        length: str,
    ) -> None:
        """Add a column of ``length`` bases from zero-based ``start`` in the sequence matched on ``join_keys``.

        Positions beyond either end of the sequence are padded with PADDING_CHAR.
        """
        # Append one padding character so that an empty subsequence at the very end still maps to a tile.
        padded = sequences.selectExpr(*join_keys, f"bases || '{PADDING_CHAR}' AS bases")
        tile_sizes = [1 << bit for bit in range(31) if self._tile_sizes >> bit & 1]
        tile_lookup = prepare_lookup(
            union_all(
                add_columns(tiles(padded, size, size), tile_size=str(size))
                for size in tile_sizes
            )
        )
        rows = add_columns(self._rows, tile=f"int(greatest({start}, 0) DIV tile_size)")
        tile_slice = (
            f"substr(bases, int(greatest({start}, 0) % tile_size) + 1, int({length}))"
        )
        subsequence = f"rpad(repeat('{PADDING_CHAR}', int(-({start}))) || {tile_slice}, int({length}), '{PADDING_CHAR}')"
        joined = rows.join(tile_lookup, [*join_keys, "tile_size", "tile"])
        self._rows = joined.selectExpr(
            *self._rows.columns, f"{subsequence} AS {output_column}"
        )


def _with_kmer_lists(
    sequences: DataFrame,
    lengths: Sequence[int],
    item_type: str,
    build_items: Callable[[Letters, Kmers], pa.Array],
    stride: int = 1,
) -> DataFrame:
    """Replace ``bases`` with a ``kmers_<k>`` array per length. Other columns are serialised to Python once per row."""

    def extract_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "bases"):
            letters = Letters.of(batch["bases"])
            kmer_columns = {}
            for k in lengths:
                batch_kmers = Kmers.of(letters, k, stride)
                offsets = np.searchsorted(batch_kmers.starts, letters.offsets).astype(
                    np.int32
                )
                kmer_columns[f"kmers_{k}"] = pa.ListArray.from_arrays(
                    offsets, build_items(letters, batch_kmers)
                )
            yield append_columns(batch.drop_columns("bases"), **kmer_columns)

    kmer_schema = StructType.fromDDL(
        ", ".join(f"kmers_{k} array<{item_type}>" for k in lengths)
    )
    return sequences.mapInArrow(
        extract_kmers, StructType([*sequences.drop("bases").schema, *kmer_schema])
    )


def extract_read_kmers(reads: DataFrame, k: int) -> DataFrame:
    """Return one row per occurrence of a canonical ``kmer`` in short sequences. The encoding is collision-free."""
    kmer_lists = _with_kmer_lists(
        reads,
        [k],
        "bigint" if k <= BASES_PER_WORD else "binary",
        lambda _, batch_kmers: batch_kmers.exact(),
    )
    return kmer_lists.selectExpr(f"* EXCEPT (kmers_{k})", f"explode(kmers_{k}) AS kmer")


def kmers(sequences: DataFrame, k: int, *, spread: bool = False) -> DataFrame:
    """Apply ``extract_read_kmers`` to sequences of any length by tiling them first.

    With ``spread``, tiles are repartitioned so that even a single chromosome is distributed across all tasks.
    """
    sequence_tiles = tiles(sequences, _KMER_TILE, k - 1)
    if spread:
        sequence_tiles = repartition_by_keys(
            sequence_tiles, *sequence_tiles.drop("bases").columns
        )
    return extract_read_kmers(sequence_tiles.drop("tile"), k)


def extract_positioned_kmers(
    sequences: DataFrame, k: int, stride: int = 1
) -> DataFrame:
    """Return canonical k-mers of up to 32 bases with their zero-based ``start`` and ``flipped`` strand flag.

    Start positions are multiples of ``stride``, which must be a small power of two.
    """

    def build_kmer_structs(letters: Letters, batch_kmers: Kmers) -> pa.Array:
        fields = [
            batch_kmers.exact(),
            letters.positions()[batch_kmers.starts],
            batch_kmers.flipped,
        ]
        return pa.StructArray.from_arrays(fields, ["kmer", "start", "flipped"])

    ascii_sequences = sequences.selectExpr(
        "* EXCEPT (bases)", f"{mask_non_ascii('bases')} AS bases"
    )
    item_type = "struct<kmer: bigint, start: bigint, flipped: boolean>"
    kmer_lists = _with_kmer_lists(
        tiles(ascii_sequences, _KMER_TILE, k - 1),
        [k],
        item_type,
        build_kmer_structs,
        stride,
    )
    rows = kmer_lists.selectExpr(f"* EXCEPT (kmers_{k})", f"inline(kmers_{k})")
    return rows.selectExpr(
        "* EXCEPT (tile, start)", f"start + tile * {_KMER_TILE}L AS start"
    )


def extract_kmer_hashes(reads: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return one ``hash`` row per canonical k-mer occurrence for each length ``k``; null if a read has no k-mers."""
    kmer_lists = _with_kmer_lists(
        reads, lengths, "bigint", lambda _, batch_kmers: batch_kmers.hashed()
    )
    stack_args = ", ".join(f"{k}, kmers_{k}" for k in lengths)
    stacked = kmer_lists.selectExpr(
        *reads.drop("bases").columns,
        f"stack({len(lengths)}, {stack_args}) AS (k, hashes)",
    )
    return stacked.selectExpr("* EXCEPT (hashes)", "explode_outer(hashes) AS hash")
