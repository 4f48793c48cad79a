"""Expressions that read message payloads: UTF-8 decoding and JSON parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.schemas import ARTICLE

# JSON white space: space, tab, line feed and carriage return. Other white
# space, such as a no-break space, is not skipped.
JSON_SPACE = "[ \\t\\r\\n]"

TOMBSTONE = "tombstone"
BAD_UTF8 = "bad_utf8"
MALFORMED = "malformed"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decoded_text(value="value") -> Column:
    """The value read as strict UTF-8, or null when it is null or invalid.

    Overlong forms, encoded surrogates, stray continuation bytes and
    truncated sequences are invalid. Nothing is trimmed or normalised.
    """
    return F.try_validate_utf8(_col(value).cast("string"))


def decode_error(value="value", text="text") -> Column:
    """``tombstone`` for a null value, ``bad_utf8`` for undecodable bytes."""
    return (
        F.when(_col(value).isNull(), F.lit(TOMBSTONE))
        .when(_col(text).isNull(), F.lit(BAD_UTF8))
        .otherwise(F.lit(None).cast("string"))
    )


def without_leading_space(text="text") -> Column:
    return F.regexp_replace(_col(text), f"^{JSON_SPACE}+", "")


def is_blank(text="text") -> Column:
    """Empty, or only JSON white space."""
    return _col(text).rlike(f"^{JSON_SPACE}*\\z")


def starts_array(text="text") -> Column:
    return _col(text).rlike(f"^{JSON_SPACE}*\\[")


def article_records(text="text", schema: T.StructType = ARTICLE) -> Column:
    """Parse text as one article object or an array of them.

    Spark's JSON reader semantics: single quotes allowed, the first complete
    value taken, names matched case-sensitively with the last repeat
    winning, non-string values kept as their compact JSON text. Returns null
    for text that is not an object or an array of objects and nulls.
    """
    return F.from_json(without_leading_space(text), T.ArrayType(schema))


def open_value(text="text") -> Column:
    """Strict JSON (double quotes only) parsed to VARIANT, first value only."""
    return F.try_parse_json(without_leading_space(text))


def open_object(text="text") -> Column:
    """The top-level fields of a strict JSON object, or null for anything else."""
    return F.try_variant_get(open_value(text), "$", "map<string,variant>")


def flag_open_record(fields: Column) -> Column:
    """Set ``processed`` to true in a map of fields, replacing any old value."""
    kept = F.map_filter(fields, lambda k, v: k != F.lit("processed"))
    return F.map_concat(kept, F.create_map(F.lit("processed"), F.parse_json(F.lit("true"))))


def json_type(value: Column) -> Column:
    """The JSON type name of a VARIANT value: string, number, boolean, null, object or array."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind == "VOID", F.lit("null"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def message_json(*fields: str | Column) -> Column:
    """A JSON object of the given columns in order, nulls written explicitly."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
