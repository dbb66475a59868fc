"""Column expressions shared by every job. All are built-in Spark expressions."""

from ledgerline.functions.payload import (
    as_boolean,
    as_instant,
    as_long,
    field_kind,
    parse_payload,
    payload_field,
    payload_text,
    payload_texts,
    scalar_text,
)
from ledgerline.functions.time import minus_days, utc_date

__all__ = [
    "as_boolean",
    "as_instant",
    "as_long",
    "field_kind",
    "parse_payload",
    "payload_field",
    "payload_text",
    "payload_texts",
    "scalar_text",
    "minus_days",
    "utc_date",
]
