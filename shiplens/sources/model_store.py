"""Save and load a lead-time model together with its feature list and metrics.

Layout under the chosen folder: ``model/`` holds the MLlib model and
``metadata/`` a one-document JSON table with the best model's name, its
type, the ordered feature names and RMSE, MAE and R2 per model.
"""

from __future__ import annotations

from pyspark.ml.regression import GBTRegressionModel, LinearRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiplens.models.training import FittedModel

METRIC = T.StructType(
    [T.StructField("RMSE", T.DoubleType()), T.StructField("MAE", T.DoubleType()), T.StructField("R2", T.DoubleType())]
)
METADATA = T.StructType(
    [
        T.StructField("best_model", T.StringType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("feature_cols", T.ArrayType(T.StringType())),
        T.StructField("metrics", T.MapType(T.StringType(), METRIC)),
    ]
)

MODEL_TYPES = {
    "LinearRegressionModel": LinearRegressionModel,
    "RandomForestRegressionModel": RandomForestRegressionModel,
    "GBTRegressionModel": GBTRegressionModel,
}


def save_model(spark: SparkSession, trained, path: str) -> None:
    """Persist the best model, the feature names it reads and every model's metrics."""
    best = trained.best_model
    best.model.write().save(f"{path}/model")
    metrics = {m["model"]: (m["rmse"], m["mae"], m["r2"]) for m in trained.metrics}
    doc = spark.createDataFrame(
        [(trained.best, type(best.model).__name__, best.feature_names, metrics)], METADATA
    )
    doc.coalesce(1).write.json(f"{path}/metadata")


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(METADATA).json(f"{path}/metadata")


def load_model(spark: SparkSession, path: str) -> FittedModel:
    """Reload a saved model with its feature names."""
    meta = read_metadata(spark, path).first()
    cls = MODEL_TYPES[meta["model_type"]]
    return FittedModel(meta["best_model"], cls.load(f"{path}/model"), list(meta["feature_cols"]))


def read_model_metrics(spark: SparkSession, path: str) -> DataFrame:
    """One row per model: rmse, mae, r2 and whether it is the saved best model."""
    meta = read_metadata(spark, path)
    return meta.select("best_model", F.explode("metrics").alias("model", "m")).select(
        "model",
        F.col("m.RMSE").alias("rmse"),
        F.col("m.MAE").alias("mae"),
        F.col("m.R2").alias("r2"),
        (F.col("model") == F.col("best_model")).alias("is_best"),
    )
