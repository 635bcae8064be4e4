"""Topic sources and sinks: Kafka, or Parquet files holding Kafka's envelope columns.

Every operator works on an envelope DataFrame (``key, value, topic,
partition, offset, timestamp``), so the transport is decided here only.  A
topic is either a ``KafkaTopic`` (broker options passed straight to Spark's
Kafka connector) or a path: a Parquet file or folder with the envelope
columns.  The Kafka path needs the connector on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleet_health import schema as S


@dataclass
class KafkaTopic:
    """A Kafka topic and the connector options (``kafka.bootstrap.servers`` and others)."""

    topic: str
    options: dict[str, str] = field(default_factory=dict)


Topic = KafkaTopic | str


def _is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file (on any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def _file_source(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Folder and options that make a file stream read exactly one Parquet file or folder.

    A streaming file source watches a folder; a single table file is read by
    watching its folder with a filter on its name.
    """
    if "*" not in path and _is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return folder, {"pathGlobFilter": name}
    return path, {}


def read_messages(spark: SparkSession, source: Topic) -> DataFrame:
    """Read a whole topic as a batch of envelopes."""
    if isinstance(source, KafkaTopic):
        return (
            spark.read.format("kafka")
            .options(**source.options)
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
            .load()
        )
    return spark.read.schema(S.ENVELOPE).parquet(source)


def stream_messages(
    spark: SparkSession,
    source: Topic,
    starting_offsets: str = "latest",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a topic as a stream of envelopes.

    Kafka: subscribe from ``starting_offsets`` and tolerate offsets lost to
    retention (``failOnDataLoss=false``).  Files: every file in the folder is
    read once, in arrival order of the files; ``starting_offsets`` does not
    apply.
    """
    if isinstance(source, KafkaTopic):
        return (
            spark.readStream.format("kafka")
            .options(**source.options)
            .option("subscribe", source.topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", "false")
            .load()
        )
    folder, opts = _file_source(spark, source)
    reader = spark.readStream.schema(S.ENVELOPE).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def spread_messages(messages: DataFrame) -> DataFrame:
    """The same messages, dealt evenly to tasks by partition and offset.

    A few large files would otherwise keep only as many cores busy, whatever
    work each message takes.  Several tasks a core even out their run times.
    """
    tasks = 4 * messages.sparkSession.sparkContext.defaultParallelism
    return messages.repartition(tasks, "partition", "offset")


def _envelope(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Those of the named envelope columns that ``df`` has, with the types of an envelope."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.ENVELOPE if f.name in names and f.name in df.columns])


def write_messages(df: DataFrame, sink: Topic) -> None:
    """Write messages: ``value`` and whichever other envelope columns ``df`` has.

    Kafka: ``key``, ``value`` and ``partition`` go through the connector; the
    broker gives offset and time.  Files: appended as Parquet with all given
    columns, so earlier messages stay and readers can order them.
    """
    if isinstance(sink, KafkaTopic):
        out = _envelope(df, ["key", "value", "partition"])
        out.write.format("kafka").options(**sink.options).option("topic", sink.topic).save()
    else:
        _envelope(df, S.ENVELOPE.names).write.mode("append").parquet(sink)


def publish_stream(df: DataFrame, sink: Topic) -> DataStreamWriter:
    """A stream writer that publishes messages to a topic; the caller sets checkpoint and trigger.

    Kafka: ``key`` and ``value``, so the messages of one key keep their order
    (a replayed micro-batch is sent again: at least once).  Files: Parquet
    with all envelope columns and Spark's log of committed files, by which
    readers, batch or streaming, see every message exactly once.
    """
    if isinstance(sink, KafkaTopic):
        out = _envelope(df, ["key", "value"])
        return out.writeStream.format("kafka").options(**sink.options).option("topic", sink.topic)
    return _envelope(df, S.ENVELOPE.names).writeStream.format("parquet").option("path", sink)


def decoded_prediction_values(messages: DataFrame) -> DataFrame:
    """MID, timestamp, status_label and rul_pred decoded from prediction message values."""
    payload = F.from_json(
        F.col("value").cast("string"),
        "MID string, timestamp string, status_label string, rul_pred double",
    )
    return messages.select(payload.alias("p")).select("p.MID", "p.timestamp", "p.status_label", "p.rul_pred")
