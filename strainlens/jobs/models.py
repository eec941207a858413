"""Training jobs for the predictive models.

Each job fits on the TRAIN split only, saves the model to a new subfolder of its output folder,
scores all samples with the reloaded model, and writes an ``evaluation`` table that records the
model location and compares its performance on the TEST split with a constant baseline.
"""

import uuid

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainlens.functions.text import literal
from strainlens.operators.learning.vectors import UNLIMITED
from strainlens.operators.relational import add_columns
from strainlens.sources.stored import publish
from strainlens.workspace import checkpointed, checkpoint_with_aggregates


def _save_model(model: Model, output_folder: str) -> str:
    location = f"{output_folder}/model-{uuid.uuid4().hex}"
    model.save(location)
    return location


def _publish_evaluation(
    predictions: DataFrame, model_location: str, output_folder: str, *metric_exprs: str
) -> None:
    test_set = predictions.filter("split = 'TEST'")
    evaluation = test_set.selectExpr(
        f"{literal(model_location)} AS model", "count(*) AS test_samples", *metric_exprs
    )
    publish(output_folder, evaluation=evaluation)


def train_species_model(examples: DataFrame, output_folder: str) -> DataFrame:
    """Fit a multinomial logistic regression on the output of ``build_species_examples`` and return its predictions."""
    examples, (training_size,) = checkpoint_with_aggregates(
        examples, "count_if(split = 'TRAIN')"
    )
    if not training_size:
        return add_columns(
            examples.drop("words"), predicted="string(NULL)", confidence="double(NULL)"
        )
    training_set = examples.filter("split = 'TRAIN'")
    vocab_size = training_set.selectExpr("explode(words)").distinct().count()
    hyperparams = {
        "regParam": 0.02,
        "standardization": False,
        "tol": 1e-5,
        "maxIter": UNLIMITED,
    }
    stages = [
        StringIndexer(
            inputCol="label", outputCol="class", stringOrderType="frequencyDesc"
        ),
        CountVectorizer(
            inputCol="words", outputCol="features", vocabSize=max(vocab_size, 1)
        ),
        LogisticRegression(labelCol="class", family="multinomial", **hyperparams),
    ]
    model = Pipeline(stages=stages).fit(training_set)
    location = _save_model(model, output_folder)
    predictions = checkpointed(predict_species(examples, location))
    _publish_evaluation(
        predictions,
        location,
        output_folder,
        "avg(int(predicted = label)) AS accuracy",
        f"avg(int(label = {literal(model.stages[0].labelsArray[0][0])})) AS baseline_accuracy",
    )
    return predictions


def predict_species(examples: DataFrame, model_location: str) -> DataFrame:
    """Score examples, replacing ``words`` with the ``predicted`` label and its probability, ``confidence``."""
    indexer, vectoriser, classifier = PipelineModel.load(model_location).stages
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted",
        labels=list(indexer.labelsArray[0]),
    )
    scored = label_decoder.transform(
        classifier.transform(vectoriser.transform(examples))
    )
    # A single-class model yields a NaN probability, so fall back to a confidence of 1.
    return scored.withColumn(
        "probability", vector_to_array(F.col("probability"))
    ).selectExpr(
        *examples.drop("words").columns,
        "predicted",
        "nanvl(array_max(probability), 1D) AS confidence",
    )


def train_completeness_model(examples: DataFrame, output_folder: str) -> DataFrame:
    """Fit a piecewise linear ridge regression on ``build_completeness_examples`` output and return its predictions."""
    examples, (training_mean,) = checkpoint_with_aggregates(
        examples, "avg(if(split = 'TRAIN', actual_pct, NULL))"
    )
    if training_mean is None:
        return add_columns(examples.drop("features"), predicted_pct="double(NULL)")
    model = LinearRegression(labelCol="actual_pct", regParam=0.5).fit(
        examples.filter("split = 'TRAIN'")
    )
    location = _save_model(model, output_folder)
    predictions = predict_completeness(examples, location)
    _publish_evaluation(
        predictions,
        location,
        output_folder,
        "sqrt(avg(pow(predicted_pct - actual_pct, 2))) AS rmse",
        f"sqrt(avg(pow({training_mean}D - actual_pct, 2))) AS baseline_rmse",
    )
    return predictions


def predict_completeness(examples: DataFrame, model_location: str) -> DataFrame:
    """Score examples, replacing ``features`` with ``predicted_pct``, clamped to [0, 100]."""
    scored = LinearRegressionModel.load(model_location).transform(examples)
    return scored.selectExpr(
        "* EXCEPT (features, prediction)",
        "least(greatest(prediction, 0), 100) AS predicted_pct",
    )
