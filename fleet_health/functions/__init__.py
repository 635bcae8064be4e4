"""Column-level helpers: number parsing, bands, names, hashing, time parsing."""

from fleet_health.functions.columns import (
    DECIMAL_PATTERN,
    health_band,
    is_decimal_text,
    machine_name,
    parse_number,
    parse_utc_timestamp,
    round_half_up,
    seeded_hash,
    status_label,
    utc_clock,
)

__all__ = [
    "DECIMAL_PATTERN",
    "health_band",
    "is_decimal_text",
    "machine_name",
    "parse_number",
    "parse_utc_timestamp",
    "round_half_up",
    "seeded_hash",
    "status_label",
    "utc_clock",
]
