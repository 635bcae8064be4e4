"""Fleet monitor jobs over the prediction topic.

They answer the monitor's questions in batch: which messages are accepted,
each machine's latest state, fleet counts and bands, the urgency list,
recent predictions and trends, and late messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_health.operators import fleet as FL
from fleet_health.operators.ordered import global_row_number
from fleet_health.operators.readings import decode_readings
from fleet_health.sources import tables as T
from fleet_health.sources.state import VersionedTable
from fleet_health.sources.storage import new_output_dir

PREDICTIONS = "prediction_messages"


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded prediction envelopes (with the internal JSON-object flag)."""
    return FL.decode_predictions(T.load_table(spark, data_dir, PREDICTIONS))


def accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction messages the monitor accepts."""
    return FL.valid_predictions(decoded(spark, data_dir))


def state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state per machine."""
    return FL.latest_state(accepted(spark, data_dir))


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prediction message decoded, with defaults applied."""
    return decoded(spark, data_dir).select(
        "partition", "offset", "arrival_ts", "MID", "timestamp", "status_label", "rul_pred"
    )


def valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted prediction messages with their health band."""
    return accepted(spark, data_dir)


def quarantine_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected prediction messages with the reason, published as a quarantine table."""
    rejected = FL.quarantine_predictions(decoded(spark, data_dir))
    path = f"{new_output_dir(spark, 'quarantine_predictions')}/quarantine"
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def encode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted predictions re-encoded as compact JSON values."""
    return FL.encode_predictions(accepted(spark, data_dir))


def join_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and RUL sides of the accepted predictions joined on trimmed MID and timestamp."""
    valid = accepted(spark, data_dir)
    return FL.join_predictions(
        valid.select("MID", "timestamp", "status_label"), valid.select("MID", "timestamp", "rul_pred")
    )


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's latest accepted prediction, message count and last arrival."""
    return state(spark, data_dir)


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines in total and per band, messages accepted and the last update."""
    return FL.fleet_summary(state(spark, data_dir))


def health_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines and share per non-empty band, in severity order."""
    return FL.health_distribution(state(spark, data_dir))


def urgency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines by urgency, lowest RUL first, 25 to a page."""
    return FL.urgency_table(state(spark, data_dir))


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 100 accepted predictions by arrival."""
    return FL.recent_predictions(accepted(spark, data_dir))


def pick_trend_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten machines to appear within the last 100 accepted predictions."""
    return FL.pick_trend_machines(FL.recent_predictions(accepted(spark, data_dir)))


def rul_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent RUL points of each picked machine, with its current band."""
    valid = accepted(spark, data_dir)
    recent = FL.recent_predictions(valid)
    picked = FL.pick_trend_machines(recent)
    return FL.rul_trends(recent, picked, FL.latest_state(valid))


def out_of_order_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine, accepted messages and those that arrived with an older event time."""
    return FL.out_of_order(accepted(spark, data_dir))


def health_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's unbroken stretches in the critical, warning or normal band."""
    return FL.health_episodes(accepted(spark, data_dir))


def reconcile_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine, readings without a prediction and predictions beyond one per reading."""
    readings = decode_readings(T.load_table(spark, data_dir, "reading_messages"), sensors=[])
    return FL.reconcile_predictions(readings, accepted(spark, data_dir))


def fleet_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stored fleet state from the first half of the accepted messages, merge the rest.

    The state table is updated in place by machine: each merge writes a new
    version of the table and readers always see the latest committed one.
    """
    valid = accepted(spark, data_dir)
    numbered = global_row_number(valid, [F.col(c).asc() for c in FL.ARRIVAL], name="_arrival_rank")
    total = valid.count()
    half = total // 2
    first = numbered.where(F.col("_arrival_rank") <= half).drop("_arrival_rank")
    rest = numbered.where(F.col("_arrival_rank") > half).drop("_arrival_rank")
    table = VersionedTable(spark, f"{new_output_dir(spark, 'fleet_state')}/state")
    table.write(FL.latest_state(first))
    table.write(FL.merge_state(table.read(), rest))
    return table.read()
