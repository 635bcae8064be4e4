"""JSON payload expressions for reading and prediction messages.

Messages travel as UTF-8 JSON in the ``value`` column of a Kafka-style
envelope.  Decoding uses ``from_json`` with a fixed schema, so unknown fields
are ignored, absent fields are null and a malformed payload never fails the
job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleet_health import schema
from fleet_health.functions.columns import DECIMAL_PATTERN

#: Words that the JSON reader takes for numbers even when they are sent as text.
NUMBER_WORD = "[+-]?(NaN|INF|Infinity)"
_END = "end of message"


def payload_text(value: Column | str = "value") -> Column:
    """The message value as UTF-8 text."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def _json_object(text: Column, fields: T.StructType) -> Column:
    """The fields of a text that is exactly one JSON object, else null.

    The JSON reader stops after the first value and takes single quotes, so
    the text is read as the first of two elements of a list: anything beside
    the one object leaves another list, or none.  The text is parsed once.
    """
    pair = F.concat(F.lit("["), text, F.lit(f',{{"MID":"{_END}"}}]'))
    parsed = F.from_json(pair, T.ArrayType(fields), {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    alone = F.transform(F.array(parsed), lambda p: F.when((F.size(p) == 2) & (p[1]["MID"] == _END), p[0]))
    return alone[0]


def reading_struct(text: Column, sensors: list[str] | None = None) -> Column:
    """Decode a reading payload into a struct of MID, seq_id, timestamp and sensors.

    Null when the text is not a JSON object.  MID is text; a JSON number
    gives its digits.  A sensor that is not a number is null while the other
    fields survive; the bare NaN token gives NaN.  See ``quoted_words`` for
    sensors sent as the text ``"NaN"``.
    """
    return _json_object(text, schema.reading_schema(sensors))


def quoted_words(text: Column, sensors: list[str]) -> Column:
    """Which sensors were sent as text such as ``"NaN"``, which the JSON reader takes for a number.

    A struct of one flag for each sensor; null for the usual payload without such text.
    """
    raw = _json_object(text, T.StructType([T.StructField(c, T.StringType()) for c in ["MID", *sensors]]))
    words = F.when(text.rlike(f'"{NUMBER_WORD}"'), raw)
    return F.transform(
        F.array(words), lambda w: F.when(w.isNotNull(), F.struct(*[w[s].rlike(f"^{NUMBER_WORD}$").alias(s) for s in sensors]))
    )[0]


def prediction_struct(text: Column) -> Column:
    """Decode a prediction payload into MID, timestamp, status_label and raw rul_pred; null if it is no JSON object."""
    return _json_object(text, schema.PREDICTION_PAYLOAD)


def rul_number(raw: Column) -> Column:
    """RUL from its raw JSON text: a number, or a string holding a decimal number.

    ``raw`` is what ``from_json`` gives for a string-typed field: the digits
    of a JSON number, the content of a JSON string, or ``"NaN"`` in quotes for
    the bare NaN token, which is NaN.  Anything else that is not a decimal
    number after trimming spaces is null, the text ``NaN`` included.
    """
    t = F.trim(raw)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")).when(raw == '"NaN"', F.lit(float("nan")))


def _with_bare_numbers(json: Column, fields: list[str]) -> Column:
    """JSON text whose number fields hold NaN and infinities as bare tokens, not as text."""
    quoted = rf'("(?:{"|".join(fields)})":)"(NaN|-?Infinity)"'
    return F.when(json.contains(':"NaN"') | json.contains('Infinity"'), F.regexp_replace(json, quoted, "$1$2")).otherwise(json)


def prediction_json(
    mid: Column | str = "MID",
    timestamp: Column | str = "timestamp",
    status_label: Column | str = "status_label",
    rul_pred: Column | str = "rul_pred",
) -> Column:
    """Compact JSON text with MID, timestamp, status_label and rul_pred, in that order.

    Null fields are left out, as ``to_json`` does; NaN is the bare token.
    """
    def c(x: Column | str) -> Column:
        return F.col(x) if isinstance(x, str) else x

    json = F.to_json(
        F.struct(
            c(mid).alias("MID"),
            c(timestamp).alias("timestamp"),
            c(status_label).alias("status_label"),
            c(rul_pred).cast("double").alias("rul_pred"),
        )
    )
    return _with_bare_numbers(json, ["rul_pred"])


def reading_json(sensors: list[str]) -> Column:
    """JSON text of a reading message: MID, seq_id, timestamp and the sensors, in that order; NaN is the bare token."""
    json = F.to_json(F.struct("MID", "seq_id", "timestamp", *sensors))
    return _with_bare_numbers(json, sensors) if sensors else json
