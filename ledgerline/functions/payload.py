"""Reading values out of the JSON payload of a sale.

The payload is parsed once per row into a struct of the fields a job
needs; the JSON reader skips every other key without building it.

Text semantics follow a scalar JSON extraction: a string gives its content,
a number its digits, a boolean ``true``/``false``; an absent key, JSON
null, an object or an array gives NULL. Typing then turns that text into
integers, booleans or instants, and fails the job on text that cannot be
typed instead of silently rounding or nulling it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Pattern of an ISO 8601 instant with an explicit zone: 'Z' or +HH:MM.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
_FINER_THAN_MICROS = r"(\.[0-9]{6})[0-9]+"
# The usual form, which a cast reads like the pattern above, but much faster.
_PLAIN_UTC = r"^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?Z\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(text: Column | str) -> Column:
    """JSON text to VARIANT; NULL when the text is not valid JSON (or repeats
    a key). Used where the JSON type of a value matters, as in contracts."""
    return F.try_parse_json(_col(text))


def with_single_object(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` plus column ``name``: the VARIANT of column ``text`` when the
    whole text is exactly one JSON object (JSON whitespace around it
    allowed) without repeated keys, else NULL.

    Spark's JSON parsers stop after the first complete value and ignore the
    rest, so '{"a":1}}' or '{"a":1}{"b":2}' would pass a plain parse. The
    text is therefore parsed as the first element of an array whose second
    and last element is the MD5 digest of the text itself: trailing text
    either breaks that array or changes its elements, and a text cannot
    hold its own digest to forge the closing element. The digest and the
    parse are columns of their own, so each runs once per row.
    """
    wrapped = F.concat(F.lit("["), F.col(text), F.lit(',"'), F.col("_digest"), F.lit('"]'))
    staged = df.withColumn("_digest", F.md5(F.col(text))).withColumn("_wrapped", F.try_parse_json(wrapped))
    first = F.try_variant_get(F.col("_wrapped"), "$[0]", "variant")
    closed = (F.try_variant_get(F.col("_wrapped"), "$[1]", "string") == F.col("_digest")) & F.try_variant_get(
        F.col("_wrapped"), "$[2]", "variant"
    ).isNull()
    # A value whose text starts with '{' is an object; this avoids building
    # the record's whole type description just to read its first word.
    starts_object = F.regexp_extract(F.col(text), r"^[ \t\r\n]*(.)", 1) == "{"
    single = F.when(closed & starts_object, first)
    return staged.withColumn(name, single).drop("_digest", "_wrapped")


def payload_field(variant: Column | str, key: str) -> Column:
    """The top-level value under ``key`` of a VARIANT, as a VARIANT (SQL
    NULL if absent, a VOID variant for JSON null)."""
    return F.try_variant_get(_col(variant), f"$['{key}']", "variant")


def field_kind(value: Column) -> Column:
    """Type name of a VARIANT value: BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, VOID (JSON null), OBJECT<...>, ARRAY<...>; NULL when absent."""
    return F.schema_of_variant(value)


def payload_texts(payload: Column | str, keys: list[str] | tuple[str, ...]) -> Column:
    """A struct with one text field per key, parsed from the payload in one
    pass that skips every other key.

    A string gives its content, a number its JSON digits, a boolean
    'true'/'false', JSON null or an absent key NULL. An object or array
    gives its JSON text here; :func:`scalar_text` turns that into NULL.
    """
    schema = StructType([StructField(k, StringType()) for k in keys])
    return F.from_json(_col(payload), schema)


def scalar_text(raw: Column, payload: Column | str, key: str) -> Column:
    """NULL for an object or array value, else the text from
    :func:`payload_texts`. Only text that starts like an object or array is
    checked against the parsed JSON type, so the common case costs nothing."""
    looks_nested = raw.startswith("{") | raw.startswith("[")
    kind = field_kind(payload_field(parse_payload(payload), key))
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    # The check sits in a value branch, not a condition, so Spark evaluates
    # it lazily instead of hoisting the re-parse out as a shared expression.
    checked = F.when(nested, F.lit(None).cast("string")).otherwise(raw)
    return F.when(looks_nested, checked).otherwise(raw)


def payload_text(payload: Column | str, key: str) -> Column:
    """Scalar text of one top-level payload value (see :func:`payload_texts`)."""
    raw = payload_texts(payload, [key])[key]
    return scalar_text(raw, payload, key)


def as_long(text: Column, what: str = "value") -> Column:
    """Integer text ('17', '-1') to BIGINT; other non-NULL text fails the job."""
    typed = text.try_cast("bigint")
    return F.when(text.isNull() | typed.isNotNull(), typed).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), text))
    )


def as_boolean(text: Column, what: str = "value") -> Column:
    """'true'/'false' in any letter case to BOOLEAN; other text fails the job."""
    lowered = F.lower(text)
    return (
        F.when(text.isNull(), F.lit(None).cast("boolean"))
        .when(lowered == "true", F.lit(True))
        .when(lowered == "false", F.lit(False))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what} is not true or false: "), text)))
    )


def try_instant(text: Column) -> Column:
    """ISO 8601 instant with 'Z' or an offset to TIMESTAMP, else NULL.

    The zone in the text fixes the instant, so the result does not depend
    on the session time zone. Fractions are kept to the microsecond; finer
    digits are cut off.
    """
    finer = text.rlike(_FINER_THAN_MICROS)  # rare, so most texts are not rewritten
    micros = F.when(finer, F.regexp_replace(text, _FINER_THAN_MICROS, "$1")).otherwise(text)
    slow = F.try_to_timestamp(micros, F.lit(ISO_INSTANT_PATTERN))
    return F.when(text.rlike(_PLAIN_UTC), text.try_cast("timestamp")).otherwise(slow)


def as_instant(text: Column, what: str = "value") -> Column:
    """Like :func:`try_instant`, but other non-NULL text fails the job."""
    typed = try_instant(text)
    return F.when(text.isNull() | typed.isNotNull(), typed).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not an ISO 8601 instant: "), text))
    )
