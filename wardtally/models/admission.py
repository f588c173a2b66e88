"""Logistic regression that predicts a patient's admission probability, for bed planning."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from wardtally.functions import arrival
from wardtally.models.features import fit_and_save, categorical_features


def train(archive: DataFrame, path: str) -> None:
    """Train on the rows flagged as admitted or discharged, and save the model."""
    examples = (
        _build_features(archive)
        .filter(col("admitted").isNotNull())
        .groupBy("traits", col("admitted").cast("double").alias("label"))
        .agg(count("*").alias("weight"))
    )
    priors = archive.sparkSession.sql("SELECT explode(array(0D, 1D)) AS label")
    fit_and_save(examples, priors, LogisticRegression(maxIter=40, tol=1e-5), path)


def score(archive: DataFrame, path: str) -> DataFrame:
    """Return each row's ``probability`` from the saved model and its actual ``admitted`` label."""
    scored = PipelineModel.load(path).transform(_build_features(archive))
    probability = vector_to_array(col("probability"))[1]
    return scored.select("archive_id", "admitted", probability.alias("probability"))


def _build_features(archive: DataFrame) -> DataFrame:
    admitted = when(arrival.is_admitted(), True).when(arrival.is_discharged(), False)
    features = categorical_features("triage", "mode", "age", "department")
    return archive.select(
        "archive_id", admitted.alias("admitted"), features.alias("traits")
    )
