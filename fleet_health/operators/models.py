"""Models of remaining useful life and imminent failure, built as MLlib pipelines.

Every model is a three-stage ``PipelineModel``: assemble the sensors into a
vector, scale each feature to unit sample standard deviation (no centring,
statistics from the training rows), then the estimator.  Each pipeline uses
its own intermediate column names, so a RUL model and a failure model can be
applied one after the other in a single pass over the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_health import schema as S
from fleet_health.functions.columns import status_label
from fleet_health.sources.storage import list_children, path_exists, touch

# Execution settings for tree ensembles: more nodes split per pass over the
# data and cached node ids, so deep trees need fewer distributed passes.
TREE_SPEED = {"maxMemoryInMB": 1024, "cacheNodeIds": True}

RUL_PREDICTION = "rul_pred"
FAILURE_PREDICTION = "failure_pred"


def feature_stages(features: Sequence[str], prefix: str) -> list:
    """Assembler and scaler stages writing ``<prefix>_raw`` and ``<prefix>_features``."""
    return [
        VectorAssembler(inputCols=list(features), outputCol=f"{prefix}_raw", handleInvalid="error"),
        StandardScaler(
            inputCol=f"{prefix}_raw", outputCol=f"{prefix}_features", withStd=True, withMean=False
        ),
    ]


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Assemble the feature columns into one vector in the given order; nulls raise."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def scale_features(df: DataFrame, features: Sequence[str], out: str = "scaled") -> DataFrame:
    """Scale each feature to unit sample standard deviation without centring.

    The statistics are one distributed pass over ``df``; a constant feature
    scales to 0.0.
    """
    model = Pipeline(stages=feature_stages(features, "_scale")).fit(df)
    return model.transform(df).withColumnRenamed("_scale_features", out).drop("_scale_raw")


def rul_estimator(algo: str, features_col: str, label: str = S.HOURS, seed: int = 42, **params):
    """The RUL regressor: ``linear``, ``forest`` (50 trees, depth 12) or ``gbt`` (20 x depth 5)."""
    common = {"featuresCol": features_col, "labelCol": label, "predictionCol": RUL_PREDICTION}
    if algo == "linear":
        return LinearRegression(regParam=0.0, elasticNetParam=0.0, solver="normal", **common, **params)
    if algo == "forest":
        opts = {"numTrees": 50, "maxDepth": 12, "seed": seed, **TREE_SPEED, **params}
        return RandomForestRegressor(**common, **opts)
    if algo == "gbt":
        opts = {
            "maxDepth": 5, "maxBins": 32, "maxIter": 20, "stepSize": 0.1,
            "subsamplingRate": 1.0, "lossType": "squared", "seed": seed, **params,
        }
        return GBTRegressor(**common, **opts)
    raise ValueError(f"unknown RUL model: {algo}")


def varying_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Features whose sample standard deviation over ``df`` is above zero (one aggregate)."""
    spreads = df.agg(*[F.stddev_samp(c).alias(f"_sd{i}") for i, c in enumerate(features)]).first()
    return [c for i, c in enumerate(features) if (spreads[f"_sd{i}"] or 0.0) > 0.0]


def fit_rul(train: DataFrame, features: Sequence[str], algo: str = "forest", **params) -> PipelineModel:
    """Fit assembler, scaler and RUL regressor on the training rows.

    The linear model solves the normal equations exactly; features that are
    constant on the training rows scale to zero and would make them
    singular, so they are left out (their effect is absorbed by the
    intercept and predictions are unchanged).
    """
    used = varying_features(train, features) if algo == "linear" else list(features)
    stages = [*feature_stages(used, "rul"), rul_estimator(algo, "rul_features", **params)]
    return Pipeline(stages=stages).fit(train)


def fit_failure(
    train: DataFrame,
    features: Sequence[str],
    label: str = S.FAILURE_LABEL,
    seed: int = 42,
    **params,
) -> PipelineModel:
    """Fit assembler, scaler and a random-forest classifier of failure within the horizon."""
    opts = {"numTrees": 50, "maxDepth": 12, "seed": seed, **TREE_SPEED, **params}
    clf = RandomForestClassifier(
        featuresCol="failure_features",
        labelCol=label,
        predictionCol=FAILURE_PREDICTION,
        probabilityCol="failure_probability",
        rawPredictionCol="failure_raw_prediction",
        **opts,
    )
    return Pipeline(stages=[*feature_stages(features, "failure"), clf]).fit(train)


def prediction_col(model: PipelineModel) -> str:
    """Name of the prediction column a pipeline writes, read from its last stage."""
    return model.stages[-1].getOrDefault("predictionCol")


def input_features(model: PipelineModel) -> list[str]:
    """Feature columns a pipeline assembles, read from its first stage."""
    return list(model.stages[0].getInputCols())


def r2_score(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row with ``r2`` = 1 - SSE / SST over the scored rows, as a distributed aggregate."""
    y, p = F.col(label), F.col(prediction)
    stats = scored.agg(
        F.count(y).alias("_n"),
        F.sum((y - p) * (y - p)).alias("_sse"),
        F.var_pop(y).alias("_var"),
    )
    return stats.select(
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var") * F.col("_n"))).alias("r2")
    )


def accuracy_score(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row with ``accuracy`` and ``majority_rate`` over the scored rows."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(
        F.avg((y == p).cast("double")).alias("accuracy"),
        F.greatest(F.avg((y == 1).cast("double")), F.avg((y != 1).cast("double"))).alias("majority_rate"),
    )


def same_predictions(a: PipelineModel, b: PipelineModel, rows: DataFrame, key: str) -> bool:
    """True when two pipelines give identical (key, prediction) multisets on ``rows``."""
    pa, pb = prediction_col(a), prediction_col(b)
    left = a.transform(rows).select(key, F.col(pa).alias("_p"))
    right = b.transform(rows).select(key, F.col(pb).alias("_p"))
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


COMMITTED = "_COMMITTED"


def _model_versions(spark, path: str) -> list[int]:
    names = list_children(spark, path)
    return sorted(
        int(n[2:]) for n in names if n.startswith("v=") and path_exists(spark, f"{path}/{n}/{COMMITTED}")
    )


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline at ``path``, replacing any earlier one for readers.

    Each save is a new version folder under ``path`` with a commit marker
    written last; ``load_model`` loads the newest committed version, so an
    interrupted save is never loaded and nothing earlier is deleted.
    Returns the version folder.
    """
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    root = path.rstrip("/")
    taken = [int(n[2:]) for n in list_children(spark, root) if n.startswith("v=")]
    target = f"{root}/v={max(taken) + 1 if taken else 0}"
    model.write().save(target)
    touch(spark, f"{target}/{COMMITTED}")
    return target


def load_model(path: str) -> PipelineModel:
    """Load the newest committed version saved by ``save_model`` (or a plain saved pipeline)."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    root = path.rstrip("/")
    versions = _model_versions(spark, root)
    if versions:
        return PipelineModel.load(f"{root}/v={versions[-1]}")
    return PipelineModel.load(root)


def has_model(spark, path: str) -> bool:
    """True when ``path`` holds a committed model version."""
    return bool(_model_versions(spark, path.rstrip("/")))


def save_models(models: dict[str, PipelineModel], root: str) -> None:
    """Save named pipelines (for example ``forest_rul`` and ``forest_failure``) under ``root``."""
    for name, model in models.items():
        save_model(model, f"{root.rstrip('/')}/{name}")


def load_models(root: str, names: tuple[str, ...] = ("forest_rul", "forest_failure")) -> dict[str, PipelineModel]:
    """Load named pipelines saved by ``save_models``; each is loaded once per call."""
    return {name: load_model(f"{root.rstrip('/')}/{name}") for name in names}


def score(readings: DataFrame, rul_model: PipelineModel, failure_model: PipelineModel) -> DataFrame:
    """Apply both models in one chained pass: adds ``status_label`` and ``rul_pred``.

    Only map-side work: no shuffle, no Python UDF.  Intermediate model
    columns are dropped.
    """
    rul_col, fail_col = prediction_col(rul_model), prediction_col(failure_model)
    before = readings.columns
    scored = failure_model.transform(rul_model.transform(readings))
    out = scored.withColumn("status_label", status_label(F.col(fail_col)))
    if rul_col != RUL_PREDICTION:
        out = out.withColumnRenamed(rul_col, RUL_PREDICTION)
    keep = [c for c in before if c not in ("status_label", RUL_PREDICTION)]
    return out.select(*keep, "status_label", RUL_PREDICTION)


def linear_coefficients(
    df: DataFrame, features: Sequence[str], label: str = S.HOURS, scaled_col: str = "scaled"
) -> DataFrame:
    """Ordinary least squares on an already scaled feature vector: intercept and coefficients.

    Features whose scaled values are all zero carry no information; they are
    left out of the normal equations (which would otherwise be singular) and
    reported with coefficient 0.
    """
    names = list(features)
    spark = df.sparkSession
    arr = vector_to_array(F.col(scaled_col))
    spreads = df.agg(*[F.max(F.abs(arr[i])).alias(f"m{i}") for i in range(len(names))]).first()
    used = [i for i in range(len(names)) if (spreads[f"m{i}"] or 0.0) > 0.0]
    parts = df.select(F.col(label), *[arr[i].alias(f"_x{i}") for i in used])
    assembled = VectorAssembler(inputCols=[f"_x{i}" for i in used], outputCol="_x").transform(parts)
    lr = LinearRegression(
        featuresCol="_x", labelCol=label, regParam=0.0, elasticNetParam=0.0,
        solver="normal", standardization=False, fitIntercept=True,
    ).fit(assembled)
    coef = dict(zip(used, lr.coefficients.toArray().tolist()))
    rows = [("intercept", float(lr.intercept))] + [
        (n, float(coef.get(i, 0.0))) for i, n in enumerate(names)
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")
