"""Encoding, decoding and validation of snapshot messages.

A message is a UTF-8 JSON object with the seven members of ``schemas.MESSAGE``.
Decoding uses ``from_json`` with that fixed schema in its permissive mode:
member names match case-sensitively, unknown members are ignored, and a counter
that is not a JSON integer becomes null while the other members stand. Bytes
that are not valid UTF-8, and text that is not a JSON object, decode to seven
nulls. Everything stays inside the JVM (no Python per row).

Spark's parsers stop at the end of the first value, so text that goes on after
its closing brace would pass. Both decoding and validation therefore parse the
text as the first element of a list that ends in a null, and accept exactly
these two elements. Of a repeated member name the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vidpulse.functions._cols import as_col
from vidpulse.schemas import MESSAGE, MESSAGE_FIELDS

# Validation outcomes, in the order they are tested; the first that applies wins.
NOT_UTF8 = "not_utf8"
NOT_JSON_OBJECT = "not_json_object"
MISSING_VIDEO_ID = "missing_video_id"
BAD_COUNTER = "bad_counter"
OK = "ok"

# Variant type names of JSON numbers that fit a 64-bit integer.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def one_object(text, schema) -> Column:
    """Text that is exactly one JSON object, parsed; anything else gives null.

    The list is parsed once: the lambda only looks at the result.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), as_col(text), F.lit(",null]")), ArrayType(schema), options)
    return F.transform(F.array(listed), lambda a: F.when((F.size(a) == 2) & F.get(a, F.lit(1)).isNull(), F.get(a, F.lit(0))))[0]


def message_text(value) -> Column:
    """Message bytes (or text) as a string; invalid UTF-8 gives null."""
    c = as_col(value).cast("string")
    return F.when(F.is_valid_utf8(c), c)


def decode_message(value, schema=MESSAGE) -> Column:
    """Decode message bytes or text into a struct of the message fields.

    The result is null when the value is not valid UTF-8 or not a JSON object,
    so selecting ``"<struct>.*"`` gives seven nulls for such rows.
    """
    text = message_text(value)
    return one_object(text, schema)


def decoded_columns(struct_col: str = "m", fields=MESSAGE_FIELDS) -> list[Column]:
    """Promote the decoded struct's fields to top-level columns."""
    return [F.col(f"{struct_col}.{name}").alias(name) for name in fields]


def decode_into_columns(df, value: str = "value", keep=(), schema=MESSAGE):
    """``keep`` columns plus the decoded message fields, parsing each value once.

    The struct is expanded by a generator (``inline`` of a one-element array)
    rather than by a projection: filters on the decoded fields then stay above
    the parse, where a projection would let the optimizer push them below it
    and repeat ``from_json`` once per filter.
    """
    return df.select(*keep, F.inline(F.array(decode_message(value, schema))))


def encode_message(*cols) -> Column:
    """Serialise columns as one JSON object, writing nulls instead of omitting them."""
    names = cols or MESSAGE_FIELDS
    return F.to_json(
        F.struct(*[as_col(c) for c in names]), {"ignoreNullFields": "false"}
    )


def _member_type(doc: Column, name: str) -> Column:
    # Type name of one member: STRING, BIGINT, DECIMAL(..), VOID for JSON null,
    # and SQL null when the member is absent.
    return F.schema_of_variant(F.variant_get(doc, f"$[0].{name}", "variant"))


def parsed_document(value) -> Column:
    """The message text parsed as a variant, first in a list that ends in a null; null when it is not valid JSON.

    Repeated member names need ``session.accept_repeated_members``.
    """
    return F.try_parse_json(F.concat(F.lit("["), as_col(value).cast("string"), F.lit(",null]")))


def is_one_object(value, doc) -> Column:
    """True if the text, of which ``doc`` is the ``parsed_document``, is exactly one JSON object."""
    # Valid JSON whose first non-blank character is "{" is an object; the closing null must follow it.
    closed = F.schema_of_variant(F.variant_get(as_col(doc), "$[1]", "variant")) == "VOID"
    alone = F.variant_get(as_col(doc), "$[2]", "variant").isNull()
    return as_col(value).cast("string").rlike(r"^\s*\{") & F.coalesce(closed, F.lit(False)) & alone


def validation_reason(value, doc=None) -> Column:
    """First reason a message fails validation, or ``ok``.

    ``not_utf8``: the bytes are not valid UTF-8. ``not_json_object``: not exactly
    one JSON object. ``missing_video_id``: no string member named ``video_id``.
    ``bad_counter``: a present, non-null counter that is not a 64-bit JSON integer.
    Pass ``doc`` (a column holding ``parsed_document(value)``, computed in an
    earlier projection) so that the JSON is parsed once per record.
    """
    raw = as_col(value).cast("string")
    doc = parsed_document(value) if doc is None else as_col(doc)
    vid = _member_type(doc, "video_id")

    def bad(counter: str) -> Column:
        t = _member_type(doc, counter)
        return t.isNotNull() & (t != "VOID") & ~t.isin(*_INTEGER_TYPES)

    return (
        F.when(~F.is_valid_utf8(raw), F.lit(NOT_UTF8))
        .when(doc.isNull() | ~is_one_object(raw, doc), F.lit(NOT_JSON_OBJECT))
        .when(vid.isNull() | (vid != "STRING"), F.lit(MISSING_VIDEO_ID))
        .when(bad("viewCount") | bad("likeCount"), F.lit(BAD_COUNTER))
        .otherwise(F.lit(OK))
    )
