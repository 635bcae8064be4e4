"""Column names and fixed schemas shared by every job.

The fleet's sensor readings carry 50 sensors named ``sensor_00`` to
``sensor_50``; there is no ``sensor_15``.  History files, reading messages,
prepared tables and models all use these names in this order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 50 sensor names in table order: sensor_00 .. sensor_14, then sensor_16 .. sensor_50.
SENSORS: list[str] = [f"sensor_{i:02d}" for i in range(51) if i != 15]

# Columns of a raw history row besides the sensors.
SOURCE = "source"
ROW_INDEX = "_c0"
TIMESTAMP = "timestamp"
RUL = "rul"

# Columns added when the history is prepared for training.
HOURS = "hours_remaining_healthy"
MACHINE_ID = "machine_id"
FAILURE_LABEL = "machine_failure_in_24hrs"

# Health bands used by the fleet monitor, most severe first.
BANDS: list[tuple[str, int]] = [("critical", 1), ("warning", 2), ("normal", 3)]

# Text format of event timestamps in histories and messages.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Message envelope as delivered by a Kafka source (and by file-backed topics).
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def history_schema(sensors: list[str] | None = None) -> T.StructType:
    """All-text schema of a staged history: source, index, time, sensors, rul."""
    names = [SOURCE, ROW_INDEX, TIMESTAMP, *(SENSORS if sensors is None else sensors), RUL]
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def reading_schema(sensors: list[str] | None = None) -> T.StructType:
    """JSON schema of one reading message: motor, line number, time, sensors."""
    fields = [
        T.StructField("MID", T.StringType()),
        T.StructField("seq_id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
    ]
    fields += [T.StructField(s, T.DoubleType()) for s in (SENSORS if sensors is None else sensors)]
    return T.StructType(fields)


# JSON schema of one prediction message.  rul_pred is read as text so that
# both JSON numbers and quoted numbers can be accepted explicitly.
PREDICTION_PAYLOAD = T.StructType(
    [
        T.StructField("MID", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("status_label", T.StringType()),
        T.StructField("rul_pred", T.StringType()),
    ]
)
