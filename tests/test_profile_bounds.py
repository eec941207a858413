"""Tests comparing the fast upper bound on profile scores with exact alignment, using synthetic profiles and residues."""

import numpy as np
import pytest

from strainlens.functions.proteins import NO_CODON, align_to_profile, score_upper_bounds


@pytest.mark.parametrize("positions, count", [(1, 5), (30, 5), (60, 400)])
def test_score_upper_bound_is_valid_and_tight(positions, count):
    rng = np.random.default_rng(positions)
    profile = np.pad(
        rng.uniform(-5, 4.4, (positions, NO_CODON)),
        ((0, 0), (0, 1)),
        constant_values=-1e9,
    )
    windows = rng.integers(0, NO_CODON + 1, (count, positions + 20)).astype(np.uint8)
    for window in windows[::2]:
        homolog = np.insert(profile.argmax(1)[rng.random(positions) < 0.9], 0, 1)
        window[
            np.sort(rng.choice(len(homolog) + 3, len(homolog), replace=False)) + 5
        ] = homolog
    overestimate = (
        score_upper_bounds(profile, windows) - align_to_profile(profile, windows)[0]
    )
    assert -1e-9 <= overestimate.min() and overestimate.max() <= positions / 256
