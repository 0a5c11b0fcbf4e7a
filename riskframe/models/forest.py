"""Random forest default model (MLlib)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_forest(df: DataFrame, label: str, features: Sequence[str], max_depth: int = 5, seed: int = 0,
               trees: int = 10) -> PipelineModel:
    """Random forest classifier, square-root feature subsets per split."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_x", handleInvalid="error")
    forest = RandomForestClassifier(featuresCol="_x", labelCol="_label", numTrees=trees, maxDepth=max_depth,
                                    seed=seed, featureSubsetStrategy="sqrt")
    data = df.withColumn("_label", F.col(label).cast("double"))
    return Pipeline(stages=[assembler, forest]).fit(data)
