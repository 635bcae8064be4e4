"""Jobs that cap, split, assemble and scale the training rows, fit models and score.

Training rows are the complete prepared rows, capped reproducibly at
100,000 keys and split 80/20 by a seeded hash of each row's key (or of its
run's key, to hold out whole runs).  The fitted pipelines are saved in a
lasting folder that later sessions find again; scoring jobs load each saved
model once.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_health import schema as S
from fleet_health.operators import history as H
from fleet_health.operators import models as M
from fleet_health.operators import sampling as SP
from fleet_health.plans.history import complete_rows, history
from fleet_health.sources import messages as MSG
from fleet_health.sources import tables as T
from fleet_health.sources.storage import derived_dir, new_output_dir
from fleet_health.streaming.jobs import scored_predictions

#: Most rows that training uses unless the caller says otherwise.
CAP = 100_000


def capped_rows(spark: SparkSession, data_dir: str, with_runs: bool = False, max_rows: int | None = CAP) -> DataFrame:
    """Complete rows capped at ``max_rows`` keys by the seeded hash of ``source#_c0``; all of them for ``None``."""
    rows = complete_rows(spark, data_dir, with_runs)
    return rows if max_rows is None else SP.cap_rows(rows, max_rows)


def cap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept rows of the cap: source, _c0 and the hash that ranked them."""
    return capped_rows(spark, data_dir).select(S.SOURCE, S.ROW_INDEX, "h")


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete row tagged train or test by the seeded hash of its key."""
    return SP.split_rows(complete_rows(spark, data_dir)).select(S.SOURCE, S.ROW_INDEX, "split")


def split_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows per run, each run wholly in train or in test."""
    tagged = SP.split_by_run(complete_rows(spark, data_dir, with_runs=True))
    return tagged.groupBy(S.SOURCE, S.MACHINE_ID, "split").agg(F.count(F.lit(1)).alias("rows"))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage of training preparation.

    Input, prepared and complete rows are counted one by one; capped, train
    and test come from one pass over the capped rows.
    """
    raw = history(spark, data_dir)
    numbers = H.prepare_rows(raw)
    complete = H.drop_incomplete(numbers, [*S.SENSORS, S.HOURS, S.FAILURE_LABEL])
    first = {"input": raw.count(), "prepared": numbers.count(), "complete": complete.count()}
    sides = SP.split_rows(SP.cap_rows(complete, CAP)).agg(
        F.count(F.lit(1)).alias("capped"),
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "test").alias("test"),
    ).first()
    rows = [
        ("input", first["input"]),
        ("prepared", first["prepared"]),
        ("complete", first["complete"]),
        ("capped", sides["capped"]),
        ("train", sides["train"]),
        ("test", sides["test"]),
    ]
    return spark.createDataFrame(rows, "stage string, rows bigint")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete row's sensors as one vector (shown as an array of doubles)."""
    rows = complete_rows(spark, data_dir)
    return M.assemble(rows, S.SENSORS, "features_vec").select(
        S.SOURCE, S.ROW_INDEX, vector_to_array(F.col("features_vec")).alias("features")
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete row's vector scaled to unit sample standard deviation, uncentred."""
    rows = complete_rows(spark, data_dir)
    return M.scale_features(rows, S.SENSORS, "scaled_vec").select(
        S.SOURCE, S.ROW_INDEX, vector_to_array(F.col("scaled_vec")).alias("scaled")
    )


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of hours left on the scaled features, with the intercept."""
    rows = complete_rows(spark, data_dir)
    scaled = M.scale_features(rows, S.SENSORS, "scaled").select(S.HOURS, "scaled").persist()
    try:
        # The result holds one row per term, built from the fitted model.
        return M.linear_coefficients(scaled, S.SENSORS, S.HOURS, "scaled")
    finally:
        scaled.unpersist()


def _train_test(spark: SparkSession, data_dir: str, by_run: bool = False, max_rows: int | None = CAP):
    """Capped, split training rows, spread over the cluster's cores and persisted.

    Up to ``CAP`` rows are hash-partitioned by row key over all cores.  With a
    higher cap or none, the partitions grow in number with the rows, about
    ``CAP`` in each.  Sorting within partitions keeps the fitted models
    reproducible from run to run.
    """
    capped = capped_rows(spark, data_dir, by_run, max_rows)
    tagged = SP.split_by_run(capped) if by_run else SP.split_rows(capped)
    parts = max(1, spark.sparkContext.defaultParallelism)
    if max_rows is None or max_rows > CAP:
        parts = max(parts, -(-capped.count() // CAP))
    tagged = (
        tagged.withColumn("_row", SP.row_key())
        .repartition(parts, "_row")
        .sortWithinPartitions("_row")
        .persist()
    )
    train, test = SP.split_pair(tagged)
    return tagged, train, test


def train_rul_forest(
    spark: SparkSession, data_dir: str, model_path: str | None = None, max_rows: int | None = CAP, rows: tuple | None = None
) -> DataFrame:
    """Fit the deployed forest of hours left, save it, reload it and report held-out R squared.

    ``rows`` takes what ``_train_test`` gave, to fit several models on it; the caller lets go of it.
    """
    tagged, train, test = rows or _train_test(spark, data_dir, max_rows=max_rows)
    try:
        model = M.fit_rul(train, S.SENSORS, "forest")
        path = model_path or f"{derived_dir(spark, "models", data_dir)}/forest_rul"
        M.save_model(model, path)
        loaded = M.load_model(path)
        if not M.same_predictions(model, loaded, test, "_row"):
            raise RuntimeError("reloaded RUL model predicts differently")
        r2 = M.r2_score(loaded.transform(test), S.HOURS, M.prediction_col(loaded)).first()["r2"]
        counts = tagged.groupBy().agg(
            F.count_if(F.col("split") == "train").alias("train_rows"),
            F.count_if(F.col("split") == "test").alias("test_rows"),
        ).first()
        return spark.createDataFrame(
            [("forest_rul", counts["train_rows"], counts["test_rows"], r2)],
            "model string, train_rows bigint, test_rows bigint, r2 double",
        )
    finally:
        if rows is None:
            tagged.unpersist()


def train_failure_classifier(
    spark: SparkSession, data_dir: str, model_path: str | None = None, max_rows: int | None = CAP, rows: tuple | None = None
) -> DataFrame:
    """Fit the deployed failure classifier, save, reload and report accuracy and majority rate.

    ``rows`` is as in ``train_rul_forest``.
    """
    tagged, train, test = rows or _train_test(spark, data_dir, max_rows=max_rows)
    try:
        model = M.fit_failure(train, S.SENSORS)
        path = model_path or f"{derived_dir(spark, "models", data_dir)}/forest_failure"
        M.save_model(model, path)
        loaded = M.load_model(path)
        if not M.same_predictions(model, loaded, test, "_row"):
            raise RuntimeError("reloaded failure model predicts differently")
        acc = M.accuracy_score(loaded.transform(test), S.FAILURE_LABEL, M.prediction_col(loaded)).first()
        counts = tagged.groupBy().agg(
            F.count_if(F.col("split") == "train").alias("train_rows"),
            F.count_if(F.col("split") == "test").alias("test_rows"),
        ).first()
        return spark.createDataFrame(
            [("forest_failure", counts["train_rows"], counts["test_rows"], acc["majority_rate"], acc["accuracy"])],
            "model string, train_rows bigint, test_rows bigint, majority_rate double, accuracy double",
        )
    finally:
        if rows is None:
            tagged.unpersist()


def compare_rul_models(spark: SparkSession, data_dir: str, max_rows: int | None = CAP) -> DataFrame:
    """Held-out R squared of linear, forest and boosted-tree models on one split."""
    tagged, train, test = _train_test(spark, data_dir, max_rows=max_rows)
    try:
        counts = tagged.groupBy().agg(
            F.count_if(F.col("split") == "train").alias("train_rows"),
            F.count_if(F.col("split") == "test").alias("test_rows"),
        ).first()
        rows = []
        for algo in ("linear", "forest", "gbt"):
            model = M.fit_rul(train, S.SENSORS, algo)
            r2 = M.r2_score(model.transform(test), S.HOURS, M.prediction_col(model)).first()["r2"]
            rows.append((algo, counts["train_rows"], counts["test_rows"], r2))
        return spark.createDataFrame(rows, "model string, train_rows bigint, test_rows bigint, r2 double")
    finally:
        tagged.unpersist()


def train_rul_forest_by_run(spark: SparkSession, data_dir: str, max_rows: int | None = CAP) -> DataFrame:
    """Fit the RUL forest holding out whole runs; report rows, runs and held-out R squared."""
    tagged, train, test = _train_test(spark, data_dir, by_run=True, max_rows=max_rows)
    try:
        model = M.fit_rul(train, S.SENSORS, "forest")
        M.save_model(model, f"{new_output_dir(spark, 'train_rul_forest_by_run')}/forest_rul_by_run")
        r2 = M.r2_score(model.transform(test), S.HOURS, M.prediction_col(model)).first()["r2"]
        run = F.concat(F.col(S.SOURCE), F.lit("#"), F.col(S.MACHINE_ID))
        c = tagged.groupBy().agg(
            F.count_if(F.col("split") == "train").alias("train_rows"),
            F.count_if(F.col("split") == "test").alias("test_rows"),
            F.count_distinct(F.when(F.col("split") == "train", run)).alias("train_runs"),
            F.count_distinct(F.when(F.col("split") == "test", run)).alias("test_runs"),
        ).first()
        return spark.createDataFrame(
            [("forest_rul_by_run", c["train_rows"], c["test_rows"], c["train_runs"], c["test_runs"], r2)],
            "model string, train_rows bigint, test_rows bigint, train_runs bigint, test_runs bigint, r2 double",
        )
    finally:
        tagged.unpersist()


def saved_models(spark: SparkSession, data_dir: str):
    """The deployed RUL forest and failure classifier for ``data_dir``, trained once, on the same rows, and reused."""
    root = derived_dir(spark, "models", data_dir)
    rul_path, fail_path = f"{root}/forest_rul", f"{root}/forest_failure"
    missing = [
        (train, path)
        for train, path in ((train_rul_forest, rul_path), (train_failure_classifier, fail_path))
        if not M.has_model(spark, path)
    ]
    if missing:
        rows = _train_test(spark, data_dir)
        try:
            for train, path in missing:
                train(spark, data_dir, path, rows=rows)
        finally:
            rows[0].unpersist()
    return M.load_model(rul_path), M.load_model(fail_path)


def score_history_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every prepared history row with both saved models and publish the predictions."""
    rul_model, fail_model = saved_models(spark, data_dir)
    # Scoring needs the cleaned sensors only, not the run ids, so the
    # segmentation shuffles are skipped.
    rows = H.fill_missing(H.prepare_rows(history(spark, data_dir)), S.SENSORS, 0.0)
    scored = M.score(rows.select(S.SOURCE, S.ROW_INDEX, *S.SENSORS), rul_model, fail_model)
    out = f"{new_output_dir(spark, 'score_history_batch')}/predictions"
    scored.select(S.SOURCE, S.ROW_INDEX, "status_label", "rul_pred").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def score_readings_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every reading message with both saved models; publish JSON predictions.

    The predictions are written to the prediction sink as message values and
    the job returns them decoded.
    """
    rul_model, fail_model = saved_models(spark, data_dir)
    readings = MSG.spread_messages(T.load_table(spark, data_dir, "reading_messages"))
    predictions = scored_predictions(readings, rul_model, fail_model)
    sink = f"{new_output_dir(spark, 'score_readings_batch')}/predictions"
    MSG.write_messages(predictions, sink)
    return MSG.decoded_prediction_values(MSG.read_messages(spark, sink))
