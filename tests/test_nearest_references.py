"""Tests for partitioning in the nearest-reference search, using synthetic references."""

import random
import re

from strainlens.operators.assemblies.kmer_content import nearest_references
from tests.support import contigs, random_dna, create_df, collect_sorted_tuples


def test_contig_and_hit_partition_counts_scale_with_total_bases(spark, capsys):
    rng = random.Random(1)
    genomes = {"A1": random_dna(rng, 420), "A2": random_dna(rng, 420)}
    drafts_df = contigs(
        R_1=[genomes["A1"][:220], genomes["A1"][100:220]], R_2=[genomes["A2"]]
    )
    nearest_df = nearest_references(
        drafts_df,
        create_df("assembly string, bases string", genomes.items()),
        task_letters=40,
    )
    assert collect_sorted_tuples(nearest_df) == [("R_1", "A1", 0.5), ("R_2", "A2", 1.0)]
    nearest_df.explain()
    assert (
        len(
            re.findall(
                r"hashpartitioning\(sample_id#\d+, 20\)", capsys.readouterr().out
            )
        )
        >= 2
    )
