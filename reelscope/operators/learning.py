"""Model fitting with Spark ML: text features, hash folds and out-of-fold predictions.

Folds are assigned by a hash of the row's key, so a key always lands in
the same fold on every run and partitioning.  Out-of-fold predictions come
from ``k`` models, each fitted without the fold it predicts; rows without a
target are predicted by one model fitted on all targets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, IDF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_FOLDS = 5


def fold_of(key: Column, k: int = N_FOLDS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(k)).cast("int")


def text_feature_stages(tokens_col: str, extra: list[str], num_features: int = 1 << 16) -> list:
    """Hashed term frequencies, IDF weights, plus numeric columns, into ``features``."""
    stages = [
        HashingTF(inputCol=tokens_col, outputCol="__tf", numFeatures=num_features),
        IDF(inputCol="__tf", outputCol="__tfidf", minDocFreq=2),
    ]
    stages.append(VectorAssembler(inputCols=["__tfidf", *extra], outputCol="features"))
    return stages


def out_of_fold(labelled: DataFrame, unlabelled: DataFrame | None, key: str,
                make_pipeline: Callable[[], Pipeline], k: int = N_FOLDS) -> tuple[DataFrame, PipelineModel]:
    """Predictions for every labelled row from a model that did not see its fold,
    and for unlabelled rows from a model fitted on all labelled rows.

    Returns the union of predictions (with ``fold``, -1 for unlabelled rows)
    and the model fitted on all labelled rows.
    """
    data = labelled.withColumn("fold", fold_of(F.col(key), k)).checkpoint()
    parts = []
    for f in range(k):
        model = make_pipeline().fit(data.where(F.col("fold") != f))
        parts.append(model.transform(data.where(F.col("fold") == f)))
    full = make_pipeline().fit(data)
    if unlabelled is not None:
        parts.append(full.transform(unlabelled.withColumn("fold", F.lit(-1))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out, full
