"""Synthetic marker-gene results. Each culture has background taxa and one main species; a third share that species."""

import random

import numpy as np
from pyspark.sql import DataFrame

from tests.support import create_df

Cultures = dict[str, dict[str, int]]


def generate_random_cultures(count: int) -> Cultures:
    """Return read counts by taxon for each sample. A sample's first taxon is the cultured species."""
    rng, cultures = random.Random(7), {}
    for i in range(count):
        species = f"species {rng.choice([0] * 5 + list(range(1, 11)))}"
        background_ranks = rng.choices(
            range(90),
            [1 / (rank + 3) for rank in range(90)],
            k=200 if i % 100 == 0 else 4,
        )
        cultures[f"R_{i}"] = {species: rng.randrange(300, 3000)}
        cultures[f"R_{i}"] |= {
            f"background {rank}": int(2 ** rng.uniform(0, 10))
            for rank in background_ranks
        }
    return cultures


def generate_uniform_families(num_families: int, family_size: int) -> Cultures:
    """Return profiles with no dominant taxon. Members of a family share 100 taxa of roughly equal abundance."""
    rng, cultures = random.Random(8), {}
    for family in range(num_families):
        taxa = rng.sample(range(1500), 100)
        for member in range(family_size):
            cultures[f"F{family}_{member}"] = {
                f"taxon {taxon}": rng.randint(80, 120) for taxon in taxa
            }
    return cultures


def make_marker_profiles(cultures: Cultures) -> DataFrame:
    rows = [
        (sample, list(read_counts.items())) for sample, read_counts in cultures.items()
    ]
    return create_df(
        "sample_id string, taxa_16s array<struct<taxon: string, reads: bigint>>",
        [*rows, ("no taxa", [])],
    )


def to_unit_vectors(cultures: Cultures) -> np.ndarray:
    taxa = sorted(set().union(*cultures.values()))
    count_matrix = np.array(
        [
            [read_counts.get(taxon, 0) for taxon in taxa]
            for read_counts in cultures.values()
        ]
    )
    return np.sqrt(count_matrix / count_matrix.sum(axis=1, keepdims=True))
