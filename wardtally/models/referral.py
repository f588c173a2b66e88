"""Multinomial logistic regression that predicts the target department of an arrival's referral."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat,
    count,
    lit,
    when,
)

from wardtally.functions import arrival
from wardtally.models.features import fit_and_save, tokenize_note, categorical_features
from wardtally.operators.joins import broadcast_if_small
from wardtally.operators.waits import OTHER_DEPARTMENTS


def add_referral_label(archive: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``referral``: the target department, ``Other`` for a non-target, or null if blank."""
    department = col("department")
    referral = when(col("list_position").isNotNull(), department).when(
        department != "", OTHER_DEPARTMENTS
    )
    return (
        archive.withColumn("department", arrival.stripped_department())
        .join(broadcast_if_small(targets), "department", "left")
        .select(*archive.columns, referral.alias("referral"))
    )


def train(df: DataFrame, targets: DataFrame, path: str) -> None:
    """Train on the rows from ``add_referral_label`` that have a referral, and save the model."""
    spark = df.sparkSession
    other_class = spark.range(1, numPartitions=1).select(
        lit(OTHER_DEPARTMENTS).alias("referral")
    )
    row_number = F.row_number().over(
        Window.orderBy(col("referral") != OTHER_DEPARTMENTS, "referral")
    )
    class_names = other_class.union(targets.select("department")).distinct()
    class_names.withColumn("label", (row_number - 1).cast("double")).write.parquet(
        f"{path}/classes"
    )
    classes = _read_class_labels(df, path)
    examples = (
        _build_features(df.filter(col("referral").isNotNull()))
        .groupBy("traits", "referral")
        .agg(count("*").alias("weight"))
        .join(broadcast_if_small(classes), "referral")
        .drop("referral")
    )
    regression = LogisticRegression(family="multinomial", maxIter=25, tol=1e-4)
    fit_and_save(examples, classes.select("label"), regression, f"{path}/regression")


def score(df: DataFrame, path: str) -> DataFrame:
    """Return each row's ``suggested`` referral and its probability from the saved model.

    ``df`` must have the ``referral`` column from ``add_referral_label``.
    """
    scored = PipelineModel.load(f"{path}/regression").transform(_build_features(df))
    classes = _read_class_labels(df, path).toDF("suggested", "likeliest")
    return (
        scored.withColumn("chances", vector_to_array(col("probability")))
        .withColumn("confidence", array_max("chances"))
        .withColumn("likeliest", array_position("chances", col("confidence")) - 1.0)
        .join(broadcast_if_small(classes), "likeliest", "left")
        .select("archive_id", col("referral").alias("label"), "suggested", "confidence")
    )


def _read_class_labels(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema("referral string, label double").parquet(
        f"{path}/classes"
    )


def _build_features(df: DataFrame) -> DataFrame:
    features = concat(categorical_features("triage", "mode", "age"), tokenize_note())
    return df.select("archive_id", "referral", features.alias("traits"))
