"""JSON event bodies: validation, decoding and encoding as column expressions.

A body is parsed once into a VARIANT, which keeps each field's JSON type, so a
number can be told from a string holding digits and an explicit null from an
absent key. Everything runs as built-in JVM expressions; no Python per row.

Validation rules for one message body:

* it is a JSON object (otherwise ``malformed``: NULL, empty, not JSON, or JSON
  that is not an object);
* it holds all nine record keys; extra keys are ignored (``missing_field``);
* ``transaction_id`` is not null (``null_key``);
* text fields are strings or null; ``amount`` is a JSON number or null whose
  value fits DECIMAL(12,2) after rounding half up to 2 places; ``timestamp`` is
  null or an ISO-8601 date-time, read as UTC when it has no offset; ``is_fraud``
  is null or an integer that fits SMALLINT (``bad_value`` otherwise).

The first failing rule, in that order, is the reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlens.schema import BASE_COLUMNS, TEXT_COLUMNS

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
NULL_KEY = "null_key"
BAD_VALUE = "bad_value"

# ISO-8601 date-time: date, 'T', time, optional seconds and fraction, optional Z or +-HH, +-HHMM or +-HH:MM.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

# Micro-second ISO form written for event timestamps, always in UTC.
EVENT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_TYPES = _INTEGER_TYPES + ("FLOAT", "DOUBLE")


def sealed_body(value: Column) -> Column:
    """The array ``[body, seal]`` as a VARIANT; NULL when it is no valid JSON.

    The parser stops at the end of the first value and ignores what follows it. The seal, a hash
    of the body, is found behind the body only if the body is one value and nothing else.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), body_seal(value), F.lit('"]')))


def body_seal(value: Column) -> Column:
    return F.md5(value)


def opened_body(sealed: Column, value: Column) -> Column:
    """The body out of ``sealed_body``; NULL when it is NULL, empty or anything but one JSON value."""
    return F.when(F.try_variant_get(sealed, "$[1]", "string") == body_seal(value), F.variant_get(sealed, "$[0]", "variant"))


def field(body: Column, name: str) -> Column:
    """One field as a VARIANT: SQL NULL when the key is absent, a variant null for JSON null."""
    return F.variant_get(body, f"$.{name}", "variant")


def json_type(field_variant: Column) -> Column:
    """Type name of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID (JSON null); NULL if absent."""
    return F.schema_of_variant(field_variant)


def is_object(body: Column) -> Column:
    """True when the body is a JSON object (an empty object included)."""
    return F.try_variant_get(body, "$", "map<string,variant>").isNotNull()


def timestamp_text_ok(text: Column) -> Column:
    return text.rlike(ISO_DATETIME_PATTERN)


def timestamp_as_instant(text: Column) -> Column:
    """An ISO text as an instant; no offset means UTC, so the session zone never applies.

    Left-out seconds and the short forms of an offset are filled up first. Then an offset is present
    exactly when the text ends in Z or its sixth character from the end is a sign.
    """
    with_seconds = F.regexp_replace(text, r"^([^T]+T\d{2}:\d{2})(?!:)", "$1:00")
    full = F.regexp_replace(F.regexp_replace(with_seconds, r"(T.*[+-]\d{2})(\d{2})$", "$1:$2"), r"(T.*[+-]\d{2})$", "$1:00")
    has_offset = full.endswith("Z") | F.substring(full, -6, 1).isin("+", "-")
    with_zone = F.when(has_offset, full).otherwise(F.concat(full, F.lit("Z")))
    return F.when(timestamp_text_ok(text), F.try_to_timestamp(with_zone).cast("timestamp"))


def typed_value(field_variant: Column, name: str) -> Column:
    """The field cast to its staging type; NULL when it cannot be cast."""
    if name == "amount":
        return F.try_variant_get(field_variant, "$", "decimal(12,2)")
    if name == "is_fraud":
        return F.try_variant_get(field_variant, "$", "smallint")
    text = F.try_variant_get(field_variant, "$", "string")
    if name == "timestamp":
        return timestamp_as_instant(text)
    return text


def value_ok(name: str, jtype: Column, typed: Column) -> Column:
    """Whether one present field holds an allowed JSON type and value (JSON null allowed)."""
    if name in TEXT_COLUMNS:
        return jtype.isin("STRING", "VOID")
    if name == "amount":
        return (jtype == "VOID") | ((jtype.isin(*_NUMBER_TYPES) | jtype.startswith("DECIMAL")) & typed.isNotNull())
    if name == "timestamp":
        return (jtype == "VOID") | ((jtype == "STRING") & typed.isNotNull())
    return (jtype == "VOID") | (jtype.isin(*_INTEGER_TYPES) & typed.isNotNull())


def reject_reason(obj: Column, jtypes: dict[str, Column], typed: dict[str, Column]) -> Column:
    """The first rule a body breaks, or NULL when it is accepted.

    ``obj`` says whether the body is an object; ``jtypes`` and ``typed`` hold
    each record field's JSON type and typed value.
    """
    missing = None
    for c in BASE_COLUMNS:
        m = jtypes[c].isNull()
        missing = m if missing is None else (missing | m)
    ok = None
    for c in BASE_COLUMNS:
        v = value_ok(c, jtypes[c], typed[c])
        ok = v if ok is None else (ok & v)
    return (
        F.when(~obj, F.lit(MALFORMED))
        .when(missing, F.lit(MISSING_FIELD))
        .when(jtypes["transaction_id"] == "VOID", F.lit(NULL_KEY))
        .when(~F.coalesce(ok, F.lit(False)), F.lit(BAD_VALUE))
    )


def encode_event(columns: list[str] | None = None) -> Column:
    """One JSON object per row with the record fields in order.

    NULL fields are written as null, the amount as an exact JSON number, the
    label as an integer and the timestamp as UTC text with microseconds and no
    offset, so decoding returns the source values exactly.
    """
    cols = columns or BASE_COLUMNS
    return F.to_json(
        F.struct(*[F.col(c) for c in cols]),
        {
            "ignoreNullFields": "false",
            "timestampFormat": EVENT_TIMESTAMP_FORMAT,
            "timestampNTZFormat": EVENT_TIMESTAMP_FORMAT,
            "timeZone": "UTC",
        },
    )
