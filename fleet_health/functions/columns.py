"""Scalar column expressions used across the jobs.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation; none of it needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent (JSON writers use one for very small or large values).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A number cell: a decimal number or NaN, with nothing but spaces around it.
NUMBER_CELL = rf"^ *(NaN|{DECIMAL_PATTERN[1:-1]}) *\z"

# Exact shape of an event timestamp text: yyyy-MM-dd HH:mm:ss.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(text: Column | str) -> Column:
    """True when the text, exactly as given, is a decimal number."""
    return _col(text).rlike(DECIMAL_PATTERN)


def parse_number(text: Column | str) -> Column:
    """Text cell to double: spaces trimmed, ``NaN`` is NaN, blank or other text is null.

    Only decimal notation counts: a status word such as ``Bad Input``, and
    forms that a plain cast would take, such as ``12d``, ``0x1p3`` or
    ``Infinity``, become null and never fail the job.
    """
    return F.regexp_extract(_col(text), NUMBER_CELL, 1).try_cast("double")


def round_half_up(x: Column | str, scale: int = 3) -> Column:
    """Round half away from zero; NaN and null pass through."""
    return F.round(_col(x), scale)


def health_band(rul: Column | str, critical: float = 50.0, warning: float = 100.0) -> Column:
    """Fleet-monitor band of a RUL value: critical, warning or normal.

    NaN compares false against both thresholds, so it lands in ``normal``.
    """
    r = _col(rul)
    return (
        F.when(F.isnan(r), F.lit("normal"))
        .when(r < critical, F.lit("critical"))
        .when(r < warning, F.lit("warning"))
        .otherwise(F.lit("normal"))
    )


def band_severity(status: Column | str) -> Column:
    """1 for critical, 2 for warning, 3 for normal."""
    s = _col(status)
    return F.when(s == "critical", 1).when(s == "warning", 2).otherwise(3).cast("int")


def status_label(prediction: Column | str) -> Column:
    """Classifier output to label: ``broken`` for class 1, else ``normal``."""
    return F.when(_col(prediction) == 1, F.lit("broken")).otherwise(F.lit("normal"))


def machine_name(x: Column | str, prefix: str = "M") -> Column:
    """Identifier or display name: a prefix followed by the value as text."""
    return F.concat(F.lit(prefix), _col(x).cast("string"))


def seeded_hash(key: Column | str, seed: int = 74) -> Column:
    """Portable 32-bit hash of a key: the first 8 hex digits of md5("<seed>:<key>").

    The same value is easy to compute in any engine, so a split or cap made
    with it can be reproduced outside Spark and does not depend on
    partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def parse_utc_timestamp(text: Column | str) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant; null when it is not one.

    Surrounding spaces are removed first.  Fractional seconds, other shapes,
    ``None`` and impossible dates give null; parsing never fails the job.
    The explicit ``Z`` suffix makes the result independent of the session
    time zone.
    """
    t = F.trim(_col(text))
    parsed = F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(t.rlike(TIMESTAMP_PATTERN), parsed)


def is_valid_timestamp_text(text: Column | str) -> Column:
    """True when the text is exactly ``yyyy-MM-dd HH:mm:ss`` naming a real instant."""
    t = _col(text)
    return t.rlike(TIMESTAMP_PATTERN) & parse_utc_timestamp(t).isNotNull()


def utc_clock(ts: Column | str, fmt: str = "HH:mm:ss") -> Column:
    """Format an instant as UTC wall-clock text, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), fmt)


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Floor an instant to a multiple of ``seconds`` since the epoch (UTC based)."""
    secs = F.unix_micros(_col(ts))
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(secs / step) * step)
