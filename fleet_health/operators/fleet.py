"""Fleet monitoring: accepted predictions, per-machine state and the views built on it.

The prediction topic carries one JSON message per scored reading.  The
monitor accepts a message when it is a JSON object with a non-empty ``MID``
and a numeric ``rul_pred`` (a quoted number counts); a missing
``status_label`` counts as ``normal``.  "Latest" means last to arrive:
arrival order is (envelope timestamp, partition, offset), not event time, so
a late message still replaces newer state.

Per-machine results are keyed aggregates with map-side partial aggregation,
so a machine that sends a third of all messages does not overload one task.
Bounded views (the last 100 messages, the first 10 machines, three bands)
use top-n plans whose size does not grow with the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_health.functions.columns import band_severity, health_band, utc_clock
from fleet_health.functions.payloads import (
    payload_text,
    prediction_json,
    prediction_struct,
    rul_number,
)
from fleet_health.operators.ordered import (
    BUCKET,
    MAX_BUCKETS,
    assign_buckets,
    before,
    carry_window,
    global_row_number,
    join_on,
    repeat_rows,
    local_window,
    whole,
)
from fleet_health.operators.slices import number_series, time_slices
from fleet_health.sources.storage import cut_lineage

ARRIVAL = ["arrival_ts", "partition", "offset"]
#: Joined rows generated at once, and about as many as one task generates.
COPY_CHUNK, TASK_ROWS = 10_000, 4_000_000
STATE_COLUMNS = ["MID", "rul", "status", "original_status", "timestamp", "messages", "last_arrival"]


def arrival_key() -> Column:
    """Struct that orders messages by arrival: broker time, then partition, then offset."""
    return F.struct(*[F.col(c) for c in ARRIVAL])


def decode_predictions(messages: DataFrame) -> DataFrame:
    """Decode prediction envelopes into partition, offset, arrival_ts and the four fields.

    ``status_label`` defaults to ``normal`` when absent or null; ``rul_pred``
    accepts a JSON number or a quoted decimal number.  A value that is not a
    JSON object gives all four fields null.  ``_is_object`` marks JSON objects.
    """
    decoded = messages.select(
        "partition",
        "offset",
        F.col("timestamp").alias("arrival_ts"),
        prediction_struct(payload_text("value")).alias("p"),
    )
    is_object = F.col("p").isNotNull()
    return decoded.select(
        "partition",
        "offset",
        "arrival_ts",
        is_object.alias("_is_object"),
        "p.MID",
        "p.timestamp",
        F.when(is_object, F.coalesce(F.col("p.status_label"), F.lit("normal"))).alias("status_label"),
        rul_number(F.col("p.rul_pred")).alias("rul_pred"),
    )


def rejection_reason(decoded: DataFrame) -> Column:
    """Why the monitor rejects a decoded prediction, or null when it accepts it."""
    return (
        F.when(~F.col("_is_object"), F.lit("not_json"))
        .when(F.col("MID").isNull() | (F.col("MID") == ""), F.lit("no_mid"))
        .when(F.col("rul_pred").isNull(), F.lit("bad_rul"))
    )


def valid_predictions(decoded: DataFrame) -> DataFrame:
    """Accepted predictions with their health band in ``status``; zero RUL is valid."""
    return decoded.where(rejection_reason(decoded).isNull()).select(
        "partition",
        "offset",
        "arrival_ts",
        "MID",
        "timestamp",
        "status_label",
        "rul_pred",
        health_band("rul_pred").alias("status"),
    )


def quarantine_predictions(decoded: DataFrame) -> DataFrame:
    """Rejected predictions with the reason: not_json, no_mid or bad_rul."""
    reason = rejection_reason(decoded)
    return decoded.select("partition", "offset", reason.alias("reason")).where(F.col("reason").isNotNull())


def latest_state(valid: DataFrame) -> DataFrame:
    """One row per machine from its last accepted message in arrival order.

    ``messages`` counts the machine's accepted messages and ``last_arrival`` is
    their greatest broker time.  ``max_by`` over the arrival struct is a
    partial aggregate, so each task reduces its share before the shuffle.
    """
    last = F.max_by(
        F.struct(
            F.col("rul_pred").alias("rul"),
            F.col("status_label").alias("original_status"),
            F.col("timestamp").alias("timestamp"),
        ),
        arrival_key(),
    )
    agg = valid.groupBy("MID").agg(
        last.alias("_last"),
        F.count(F.lit(1)).alias("messages"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    return agg.select(
        "MID",
        F.col("_last.rul").alias("rul"),
        health_band(F.col("_last.rul")).alias("status"),
        F.col("_last.original_status").alias("original_status"),
        F.col("_last.timestamp").alias("timestamp"),
        "messages",
        "last_arrival",
    )


def merge_state(state: DataFrame, batch_valid: DataFrame) -> DataFrame:
    """Merge a batch of accepted predictions into a stored state, keyed by machine.

    A machine in the batch takes the fields of its last batch message, adds
    the batch count and keeps the greater last arrival; other machines stay;
    new machines are added.  Both sides have one row per machine, so the full
    outer join carries no hot key.
    """
    b = latest_state(batch_valid).select(*[F.col(c).alias(f"b_{c}") for c in STATE_COLUMNS])
    s = state.select(*[F.col(c).alias(f"s_{c}") for c in STATE_COLUMNS])
    j = s.join(b, s["s_MID"] == b["b_MID"], "full_outer")
    has_b = F.col("b_MID").isNotNull()

    def pick(c: str) -> Column:
        return F.when(has_b, F.col(f"b_{c}")).otherwise(F.col(f"s_{c}"))

    return j.select(
        pick("MID").alias("MID"),
        pick("rul").alias("rul"),
        health_band(pick("rul")).alias("status"),
        pick("original_status").alias("original_status"),
        pick("timestamp").alias("timestamp"),
        (F.coalesce(F.col("s_messages"), F.lit(0)) + F.coalesce(F.col("b_messages"), F.lit(0)))
        .cast("long")
        .alias("messages"),
        F.greatest(F.col("s_last_arrival"), F.col("b_last_arrival")).alias("last_arrival"),
    )


def fleet_summary(state: DataFrame) -> DataFrame:
    """Machines in total and per band, messages accepted, last arrival and its clock time.

    A global aggregate, so empty state still gives one row of zeros, a null
    last arrival and ``Never``.
    """
    agg = state.agg(
        F.count(F.lit(1)).alias("machines"),
        F.count_if(F.col("status") == "critical").alias("critical"),
        F.count_if(F.col("status") == "warning").alias("warning"),
        F.count_if(F.col("status") == "normal").alias("normal"),
        F.coalesce(F.sum("messages"), F.lit(0)).cast("long").alias("messages"),
        F.max("last_arrival").alias("last_arrival"),
    )
    return agg.withColumn(
        "last_update", F.coalesce(utc_clock(F.col("last_arrival")), F.lit("Never"))
    )


def health_distribution(state: DataFrame) -> DataFrame:
    """Count and share of machines per non-empty band, in severity order.

    The grouped table has at most three rows, so the share and all-normal
    windows over it are trivially small.
    """
    counts = state.groupBy("status").agg(F.count(F.lit(1)).alias("machines"))
    whole = Window.partitionBy()
    return counts.select(
        "status",
        band_severity("status").alias("severity"),
        "machines",
        (F.col("machines") / F.sum("machines").over(whole)).alias("share"),
        F.bool_and(F.col("status") == "normal").over(whole).alias("all_normal"),
    ).orderBy("severity")


def urgency_table(
    state: DataFrame,
    page_size: int = 25,
    num_buckets: int | None = None,
    order_by: str = "rul_display",
    descending: bool = False,
    page: int | None = None,
) -> DataFrame:
    """Machines by urgency: lowest RUL (rounded to 2 places, ties to even) first, then MID.

    ``order_by`` names another column of the result to sort by, and
    ``page`` returns that page only, counted from 1.

    The rank is a parallel row number, so a fleet of millions of machines is
    ranked without a single-partition window.
    """
    shown = state.select(
        "MID",
        F.concat(F.lit("Machine "), F.col("MID")).alias("display_name"),
        F.bround(F.col("rul"), 2).alias("rul_display"),
        "status",
        F.when(F.col("timestamp").isNull() | (F.col("timestamp") == ""), F.lit("Unknown"))
        .otherwise(F.col("timestamp"))
        .alias("timestamp"),
    )
    column = F.col(order_by)
    order = [column.desc_nulls_last() if descending else column.asc_nulls_last(), F.col("MID").asc()]
    ranked = global_row_number(shown, order, keys=[], name="rank", num_buckets=num_buckets)
    if page is not None:
        ranked = ranked.where(F.col("rank").between((page - 1) * page_size + 1, page * page_size))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        (F.floor((F.col("rank") - 1) / page_size) + 1).cast("int").alias("page"),
        "MID",
        "display_name",
        "rul_display",
        "status",
        "timestamp",
    )


def recent_predictions(valid: DataFrame, n: int = 100) -> DataFrame:
    """The last ``n`` accepted messages by arrival; position 1 is the latest.

    ``orderBy(...).limit(n)`` plans as a top-n: each task keeps at most ``n``
    rows, so the final merge is bounded whatever the topic size.
    """
    desc = [F.col(c).desc() for c in ARRIVAL]
    top = valid.orderBy(*desc).limit(n)
    w = Window.orderBy(*desc)
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "partition",
        "offset",
        "arrival_ts",
        "MID",
        F.col("rul_pred").alias("rul"),
    ).orderBy("position")


def pick_trend_machines(recent: DataFrame, k: int = 10, min_points: int = 5) -> DataFrame:
    """The first ``k`` machines to appear within the recent window, in arrival order.

    No rows when the window holds fewer than ``min_points`` messages.  Works
    on the bounded output of ``recent_predictions``, so the whole-window
    count and ordering run over at most that many rows.
    """
    arrival = F.struct(*[F.col(c) for c in ARRIVAL])
    counted = recent.withColumn("_points", F.count(F.lit(1)).over(Window.partitionBy()))
    firsts = counted.groupBy("MID").agg(
        F.min(arrival).alias("_first"), F.max("_points").alias("_points")
    )
    w = Window.orderBy(F.col("_first"))
    return (
        firsts.where(F.col("_points") >= min_points)
        .select(
            F.row_number().over(w).cast("int").alias("position"),
            "MID",
            F.col("_first.arrival_ts").alias("first_arrival"),
        )
        .where(F.col("position") <= k)
        .orderBy("position")
    )


def rul_trends(recent: DataFrame, picked: DataFrame, state: DataFrame) -> DataFrame:
    """Recent (arrival_ts, rul) points per picked machine, with its current band.

    ``picked`` has at most ``k`` rows, so it is broadcast; the state lookup is
    a semi-join against those few machines before anything is joined.
    """
    pts = recent.join(F.broadcast(picked.select("MID")), "MID", "inner").groupBy("MID").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("arrival_ts"),
                    F.col("partition"),
                    F.col("offset"),
                    F.col("rul"),
                )
            )
        ).alias("_pts")
    )
    points = F.transform(
        F.col("_pts"), lambda p: F.struct(p["arrival_ts"].alias("arrival_ts"), p["rul"].alias("rul"))
    )
    current = state.join(F.broadcast(picked.select("MID")), "MID", "left_semi").select("MID", "status")
    return (
        pts.join(current, "MID", "left")
        .select("MID", points.alias("points"), F.coalesce(F.col("status"), F.lit("normal")).alias("current_status"))
    )


def out_of_order(valid: DataFrame, num_buckets: int | None = None) -> DataFrame:
    """Per machine: accepted messages and how many arrived with an older event time.

    A message is late when its timestamp text sorts before the greatest one
    among the machine's earlier messages in arrival order.  The running
    maximum is a two-level scan (see ``ordered``), so a machine with a third
    of all messages is split across many tasks.
    """
    keys = ["MID"]
    order = [F.col(c).asc() for c in ARRIVAL]
    b = assign_buckets(valid.select("MID", "timestamp", *ARRIVAL), keys, order, num_buckets)
    w = local_window(keys, order)
    local = (
        b.withColumn("_prior_max", F.max("timestamp").over(before(w)))
        .withColumn("_lrn", F.row_number().over(w))
        .withColumn("_bucket_max", F.max("timestamp").over(whole(w)))
    )
    local = cut_lineage(local)
    summary = local.where(F.col("_lrn") == 1).select(BUCKET, *keys, "_bucket_max")
    carried = summary.withColumn(
        "_carry_max", F.max("_bucket_max").over(before(carry_window(keys)))
    ).drop("_bucket_max")
    joined = join_on(local, carried, [BUCKET, *keys])
    prior = F.greatest(F.col("_prior_max"), F.col("_carry_max"))
    late = F.col("timestamp").isNotNull() & prior.isNotNull() & (F.col("timestamp") < prior)
    return joined.groupBy("MID").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(late).alias("late"),
    )


def encode_predictions(valid: DataFrame) -> DataFrame:
    """Predictions as compact JSON values (MID, timestamp, status_label, rul_pred)."""
    return valid.select("partition", "offset", prediction_json().alias("value"))


def join_predictions(status: DataFrame, rul: DataFrame) -> DataFrame:
    """Inner join of a status table and a RUL table on trimmed MID and timestamp.

    Plain join semantics: a null key matches nothing and a key present k
    times on each side gives k * k rows.  Each side is first reduced to its
    distinct (key, value) pairs with a count (a partial aggregate, so a key
    repeated thousands of times is counted where it lies); only those pairs
    are shuffled and joined, and the k * k output rows are generated after
    the join from the two counts, by as many tasks as their number asks for.
    """
    keys = [F.trim(F.col("MID")).alias("MID"), F.trim(F.col("timestamp")).alias("timestamp")]
    s = status.select(*keys, "status_label").where(F.col("MID").isNotNull() & F.col("timestamp").isNotNull())
    r = rul.select(*keys, "rul_pred").where(F.col("MID").isNotNull() & F.col("timestamp").isNotNull())
    s = s.groupBy("MID", "timestamp", "status_label").agg(F.count(F.lit(1)).alias("_ns"))
    r = r.groupBy("MID", "timestamp", "rul_pred").agg(F.count(F.lit(1)).alias("_nr"))
    pairs = cut_lineage(s.join(r, ["MID", "timestamp"], "inner"))
    copies = F.col("_ns") * F.col("_nr")
    total = pairs.agg(F.sum(copies.cast("double"))).first()[0] or 0
    tasks = min(MAX_BUCKETS, max(pairs.sparkSession.sparkContext.defaultParallelism, math.ceil(total / TASK_ROWS)))
    return repeat_rows(pairs, copies, COPY_CHUNK, tasks).select("MID", "timestamp", "status_label", "rul_pred")


def health_episodes(valid: DataFrame, num_buckets: int | None = None) -> DataFrame:
    """Each machine's health timeline: its unbroken stretches in one band, in arrival order.

    ``min_rul`` is the least RUL of an episode, NaN left out.  The episodes
    are numbered slice by slice (see ``slices``), so a machine with a third
    of all messages is not gathered in one task.
    """
    rows = valid.select("MID", "status", "rul_pred", *ARRIVAL)
    order = [F.col(c).asc() for c in ARRIVAL]
    numbered = number_series(
        rows, ["MID"], order, time_slices("arrival_ts"), F.col("status"), lambda before, now: before != now, num_buckets
    )
    return numbered.groupBy("MID", F.col("_stretch").cast("long").alias("episode")).agg(
        F.max("status").alias("status"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
        F.count(F.lit(1)).alias("messages"),
        F.min(F.when(~F.isnan("rul_pred"), F.col("rul_pred"))).alias("min_rul"),
    )


def reconcile_predictions(readings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per machine, readings that never got a prediction and predictions beyond one per reading.

    Both sides have MID and timestamp, compared exactly once trimmed of
    spaces.  Readings without either expect no prediction; predictions
    without a timestamp match nothing.  Both sides are counted together by
    (MID, timestamp), and only the counts are compared: copies on each side
    never meet as pairs, and each task adds up its own copies first.
    """
    keys = [F.trim("MID").alias("MID"), F.trim("timestamp").alias("timestamp")]
    expected = readings.where("MID is not null and timestamp is not null").select(*keys, F.lit(1).alias("_r"), F.lit(0).alias("_p"))
    published = predictions.select(*keys, F.lit(0).alias("_r"), F.lit(1).alias("_p"))
    counts = expected.unionByName(published).groupBy("MID", "timestamp").agg(F.sum("_r").alias("r"), F.sum("_p").alias("p"))
    return counts.groupBy("MID").agg(
        F.sum("r").alias("readings"),
        F.sum("p").alias("predictions"),
        F.sum(F.greatest(F.col("r") - F.col("p"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("p") - F.col("r"), F.lit(0))).alias("surplus"),
    )
