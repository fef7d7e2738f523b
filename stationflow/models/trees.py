"""Random forests on the station-hour panel, trained with MLlib.

Trees are grown by MLlib's distributed learner: each level of every tree is one
pass of partial histogram aggregates over the cached training rows, so the
rows never leave their executors and only split statistics are shuffled.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

SEED = 42


def _assembler(features, nullable=()):
    """Stages turning feature columns into one vector; nullable ones are imputed
    with their training mean first."""
    stages, cols = [], list(features)
    if nullable:
        filled = [f"{c}__filled" for c in nullable]
        stages.append(Imputer(inputCols=list(nullable), outputCols=filled, strategy="mean"))
        cols = [f"{c}__filled" if c in nullable else c for c in cols]
    stages.append(VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="error"))
    return stages


def random_forest(features, trees: int = 300, depth: int = 30, label: str = "label") -> Pipeline:
    """Square-root column sampling per split, leaf size 1; MLlib caps depth at 30.

    Deep trees keep each row's current node cached between levels
    (``cacheNodeIds``, cut by checkpoints every 10 levels) instead of
    re-walking every tree from its root on each pass, and a larger node budget
    per pass lets more open nodes share one pass over the rows.
    """
    rf = RandomForestRegressor(featuresCol="features", labelCol=label, predictionCol="y_pred", numTrees=trees,
                               featureSubsetStrategy="sqrt", maxDepth=depth, minInstancesPerNode=1,
                               subsamplingRate=1.0, bootstrap=True, seed=SEED, cacheNodeIds=True,
                               checkpointInterval=10, maxMemoryInMB=1024)
    return Pipeline(stages=_assembler(features) + [rf])


def path_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def spread(df: DataFrame) -> DataFrame:
    """Rows spread evenly over every core of the cluster before caching.

    Stored tables can come back in a few large files; training passes run one
    task per partition, so the rows are first dealt round-robin over
    ``defaultParallelism`` partitions.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def fit_or_load(estimator: Pipeline, train: DataFrame | None, path: str, train_now: bool = True) -> PipelineModel:
    """Fit on ``train`` and save to ``path``, or load the saved model.

    Loading a model that was never saved is an error.
    """
    spark = train.sparkSession if train is not None else None
    if train_now:
        cached = spread(train).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            model = estimator.fit(cached)
        finally:
            cached.unpersist()
        model.write().overwrite().save(path)
        return PipelineModel.load(path)
    if spark is not None and not path_exists(spark, path):
        raise FileNotFoundError(f"no saved model at {path}")
    return PipelineModel.load(path)


def tree_model(model: PipelineModel):
    return model.stages[-1]


def impurity_importance(model: PipelineModel, features, spark) -> DataFrame:
    """MLlib's normalised impurity-decrease importance per feature."""
    imp = tree_model(model).featureImportances.toArray().tolist()
    return spark.createDataFrame([(f, float(v)) for f, v in zip(features, imp)], "feature string, importance double")
