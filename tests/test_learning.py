"""Tests comparing clustering with a reference k-means and evaluating models on held-out samples."""

import math
import random

import numpy as np
import pytest

from strainlens.jobs import models
from strainlens.operators.learning import examples
from strainlens.operators.learning.clusters import cluster_samples
from strainlens.operators.learning.vectors import build_marker_vectors
from strainlens.sources.stored import StoredTable
from tests.cultures import (
    make_marker_profiles,
    generate_random_cultures,
    to_unit_vectors,
)
from tests.support import (
    create_df,
    collect_by_key,
    collect_dicts,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("spark")


def squared_distances(vectors, centroids):
    return ((vectors[:, None] - np.array(centroids)) ** 2).sum(axis=2)


def k_means_cost(vectors, rng):
    centroids = [rng.choice(vectors)]
    while len(centroids) < 8:
        weights = squared_distances(vectors, centroids).min(axis=1)
        centroids.append(rng.choice(vectors, p=weights / weights.sum()))
    for _ in range(30):
        assignments = squared_distances(vectors, centroids).argmin(axis=1)
        centroids = [
            vectors[assignments == cluster].mean(axis=0) for cluster in set(assignments)
        ]
    return squared_distances(vectors, centroids).min(axis=1).sum()


def test_clustering_converges_with_cost_close_to_reference_k_means():
    cultures = generate_random_cultures(500)
    assignments = collect_by_key(
        cluster_samples(build_marker_vectors(make_marker_profiles(cultures)))
    )
    vectors = to_unit_vectors(cultures)
    assert assignments.keys() == cultures.keys()
    clusters, distances = (
        np.array([assignments[sample][column] for sample in cultures])
        for column in ("cluster", "distance")
    )
    centroid_sq_distances = squared_distances(
        vectors, [vectors[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    assert distances == pytest.approx(
        np.sqrt(centroid_sq_distances[range(500), clusters]), abs=1e-6
    )
    assert (centroid_sq_distances.argmin(axis=1) == clusters).mean() >= 0.95
    rng = np.random.default_rng(1)
    assert (distances**2).sum() <= 1.15 * np.median(
        [k_means_cost(vectors, rng) for _ in range(11)]
    )


def test_distinct_profiles_get_separate_clusters_when_fewer_than_k():
    cultures = {f"R_{n}": {"a": n, "b": 3 * n} for n in range(1, 200)} | {
        "near": {"b": 3001, "a": 1000},
        "far": {"c": 1},
    }
    assignments = collect_by_key(
        cluster_samples(build_marker_vectors(make_marker_profiles(cultures)))
    )
    assert (
        len({assignments[sample]["cluster"] for sample in ("R_1", "near", "far")}) == 3
    )
    assert {row["cluster"] for row in assignments.values()} == {0, 1, 2}
    assert max(row["distance"] for row in assignments.values()) < 1e-6


def predict_species(cultures, labels, output_dir):
    examples_df = examples.build_species_examples(
        make_marker_profiles(cultures),
        create_df("sample_id string, label string", labels.items()),
    )
    return models.train_species_model(examples_df, str(output_dir))


def test_species_model_uses_only_training_labels(spark, tmp_path):
    cultures = generate_random_cultures(600)
    true_species = {sample: next(iter(profile)) for sample, profile in cultures.items()}
    labels = {
        sample: species
        for sample, species in true_species.items()
        if not sample.endswith("7")
    }
    predictions_df = predict_species(cultures, labels, tmp_path)
    held_out = collect_dicts(predictions_df.filter("split != 'TRAIN'"))
    assert (
        len(held_out) == 180
        and np.mean(
            [row["predicted"] == true_species[row["sample_id"]] for row in held_out]
        )
        > 0.9
    )
    assert all(0 <= row["confidence"] <= 1 for row in held_out)
    (evaluation,) = collect_dicts(StoredTable(spark, f"{tmp_path}/evaluation").read())
    assert (
        evaluation["test_samples"] == 120
        and evaluation["accuracy"] > 0.9 > 0.5 > evaluation["baseline_accuracy"]
    )

    decoy_labels = {
        sample: "decoy" if sample[-1] in "05" else species
        for sample, species in labels.items()
    }
    decoy_predictions_df = predict_species(cultures, decoy_labels, tmp_path)
    assert collect_sorted_tuples(
        decoy_predictions_df, "sample_id", "predicted"
    ) == collect_sorted_tuples(predictions_df, "sample_id", "predicted")


@pytest.mark.parametrize(
    ("labels", "prediction"),
    [({"R_0": "held out"}, (None, None)), ({"R_1": "sole"}, ("sole", 1.0))],
)
def test_species_model_with_zero_or_one_training_sample(tmp_path, labels, prediction):
    assert (
        collect_sorted_tuples(
            predict_species(generate_random_cultures(3), labels, tmp_path),
            "predicted",
            "confidence",
        )
        == [prediction] * 3
    )


def predict_completeness(samples, output_dir):
    schema = "sample_id string, total_reads bigint, contamination_pct double, main_pct_s double, complete_pct double"
    samples_df = create_df(schema, samples)
    qc_df = samples_df.selectExpr(
        "* EXCEPT (complete_pct)", "'OK' AS contamination_status"
    )
    return models.train_completeness_model(
        examples.build_completeness_examples(qc_df, samples_df), str(output_dir)
    )


def test_completeness_model_outperforms_mean_baseline(spark, tmp_path):
    rng = random.Random(2)
    samples = [
        ("R_wild", 10**15, 4000.0, -3000.0, 250.0),
        ("R_impure", 5, 0.0, None, 1.0),
    ]
    for index in range(600):
        read_count = int(10 ** rng.uniform(5, 7))
        contamination = rng.expovariate(0.2)
        purity = rng.uniform(40, 100)
        completeness = (
            100 * (1 - math.exp(-read_count / 4e5))
            - contamination
            - (100 - purity) / 5
            + rng.gauss(0, 4)
        )
        samples.append(
            (
                f"R_{index}",
                read_count,
                contamination,
                purity,
                min(max(completeness, 0), 100),
            )
        )
    predictions = collect_by_key(predict_completeness(samples, tmp_path))
    assert len(predictions) == 601 and predictions["R_wild"]["split"] == "UNLABELLED"
    assert all(0 <= row["predicted_pct"] <= 100 for row in predictions.values())
    errors = [
        row["predicted_pct"] - row["actual_pct"]
        for row in predictions.values()
        if row["split"] == "TEST"
    ]
    (evaluation,) = collect_dicts(StoredTable(spark, f"{tmp_path}/evaluation").read())
    assert evaluation["rmse"] == pytest.approx(np.sqrt(np.mean(np.square(errors))))
    assert evaluation["rmse"] < 0.3 * evaluation["baseline_rmse"]


@pytest.mark.parametrize(("known", "prediction"), [("R_5", None), ("R_1", 80.0)])
def test_completeness_model_with_zero_or_one_training_sample(
    tmp_path, known, prediction
):
    samples = [(known, 1000, 1.0, 99.0, 80.0), ("R_2", 10**7, 9.0, 50.0, None)]
    assert (
        collect_sorted_tuples(predict_completeness(samples, tmp_path), "predicted_pct")
        == [(prediction,)] * 2
    )
