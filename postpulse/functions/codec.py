"""Wire format of a post: UTF-8 JSON bytes to typed columns and back.

All functions return Spark column expressions, so decoding stays inside
whole-stage code generation and never goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.schema import POST, POST_FIELDS

# ISO-8601 date and time: 'T' or a space between them, optional seconds and
# fraction, optional 'Z' or numeric UTC offset.  A date alone is not a time.
ISO_DATE_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
    r"(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)

END_MARK = "__end"


def payload_text(value: Column) -> Column:
    """The payload as text, or NULL when it is NULL, empty or not valid UTF-8."""
    text = value.cast("string")
    return F.when(
        value.isNotNull() & (F.length(value) > 0) & F.is_valid_utf8(text), text
    )


def decode_payload(value: Column) -> Column:
    """Struct of the six post fields read from a binary JSON payload.

    Fields are taken by name; unknown fields are ignored.  A payload that is
    not exactly one JSON object gives NULL, and a field that does not fit its
    type (``likes`` as text or above 2**31 - 1) is NULL on its own while the
    other fields survive.

    The parser stops after the first value, so the payload is read as the
    first element of an array whose second one must still be there.  That one
    holds a hash of the payload, which no payload can hold itself.
    """
    marked = T.StructType([*POST.fields, T.StructField(END_MARK, T.LongType())])
    mark = F.xxhash64(value)
    text = F.concat(F.lit("["), payload_text(value), F.lit(f',{{"{END_MARK}":'), mark.cast("string"), F.lit("}]"))
    parsed = F.from_json(
        text, T.ArrayType(marked), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    )

    def only_post(found: Column) -> Column:
        post = F.struct(*[F.get(found, F.lit(0))[name].alias(name) for name in POST_FIELDS])
        whole = (F.size(found) == 2) & F.get(found, F.lit(0)).isNotNull() & (F.get(found, F.lit(1))[END_MARK] == mark)
        return F.when(whole, post)

    # The lambda's variable holds the parsed array, so the text is parsed once.
    return F.get(F.transform(F.array(parsed), only_post), F.lit(0))


def parse_event_time(text: Column) -> Column:
    """Event time from ISO-8601 text; an offset is converted to UTC and text
    without one is read as UTC.  Anything else gives NULL, never an error."""
    return F.when(text.rlike(ISO_DATE_TIME), F.try_to_timestamp(text))


def reject_reason(value: Column) -> Column:
    """Why a message without an event time was rejected: no_payload (NULL or
    empty), bad_json (not UTF-8 or not a JSON object) or bad_time (an object
    whose timestamp is missing, null or not an ISO-8601 date and time)."""
    return (
        F.when(value.isNull() | (F.length(value) == 0), F.lit("no_payload"))
        .when(decode_payload(value).isNull(), F.lit("bad_json"))
        .otherwise(F.lit("bad_time"))
    )


def encode_post(*fields: Column) -> Column:
    """JSON text of a post with exactly the six keys, NULLs written as null."""
    if not fields:
        fields = tuple(F.col(name) for name in POST_FIELDS)
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
