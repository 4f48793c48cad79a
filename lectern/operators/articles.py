"""Fixed-schema article processing: parse, flag, key and encode.

These are the transforms of the processing job, from decoded messages to
processed-topic messages and store documents. They are narrow (no shuffle)
and run on batch and streaming frames alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.functions.payload import article_records, is_blank, message_json, starts_array, without_leading_space
from lectern.schemas import ARTICLE, RAW_TOPIC

FIELDS = ("id", "title", "content")


def with_records(decoded: DataFrame, schema: T.StructType = ARTICLE) -> DataFrame:
    """Add ``_records``: the text parsed as article records (null when it is not).

    Parsed once into a column, so the generator and the malformed flag
    share one parse.
    """
    text = F.col("text")
    return decoded.withColumn("_records", F.when(text.isNotNull() & ~is_blank("text"), article_records("text", schema)))


def record_array(schema: T.StructType = ARTICLE) -> Column:
    """The records a message gives, from ``text`` and ``_records``.

    Unreadable or blank text and ``[]`` give none; unparseable text gives
    one all-null record.
    """
    text = F.col("text")
    return (
        F.when(text.isNull() | is_blank("text"), F.array().cast(T.ArrayType(schema)))
        .when(F.col("_records").isNull(), F.array(F.lit(None).cast(schema)))
        .otherwise(F.col("_records"))
    )


def malformed_flag() -> Column:
    """Readable, non-blank text that parses as no article nor array of them."""
    return F.col("text").isNotNull() & ~is_blank("text") & F.col("_records").isNull()


def parse_articles(
    decoded: DataFrame, schema: T.StructType = ARTICLE, carry: Sequence[str] = ("partition", "offset")
) -> DataFrame:
    """One row per article record of each readable message.

    Null or undecodable text gives no rows, nor does blank text or ``[]``.
    An object gives one row at ``pos`` 0; an array of objects and nulls one
    row per element. Anything else gives one all-null row with ``malformed``
    true. ``carry`` names input columns to keep in front. Unreadable text is
    handled inside the generator rather than by a filter, so each message's
    text is decoded once.
    """
    names = [f.name for f in schema.fields]
    exploded = with_records(decoded, schema).select(
        *carry, malformed_flag().alias("malformed"), F.posexplode(record_array(schema)).alias("pos", "_record")
    )
    return exploded.select(*carry, "pos", *[F.col("_record")[n].alias(n) for n in names], "malformed")


def array_elements(decoded: DataFrame) -> DataFrame:
    """Decoded messages whose text is a JSON array, with the array's length.

    The length counts every element, whatever its type; text that is not a
    complete array (truncated, say) is left out.
    """
    arrays = decoded.where(F.col("text").isNotNull() & starts_array("text"))
    length = F.json_array_length(without_leading_space("text"))
    return arrays.withColumn("elements", length).where(F.col("elements").isNotNull())


def mark_processed(articles: DataFrame) -> DataFrame:
    """Set ``processed`` to boolean true on every row, replacing any value."""
    return articles.withColumn("processed", F.lit(True))


def article_key(id_col: Column | str = "id") -> Column:
    """The message key of a record: its id, or the text ``None`` for a null id."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(c, F.lit("None"))


def with_key(articles: DataFrame, field: str = "id") -> DataFrame:
    return articles.withColumn("key", article_key(field))


def encode_value(fields: Sequence[str] = (*FIELDS, "processed")) -> Column:
    """The JSON message value of a processed record, every field present."""
    return message_json(*fields)


def missing_fields(fields: Sequence[str] = FIELDS) -> Column:
    """The names of the null fields among ``fields``, in order."""
    return F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields]))


def check_required(articles: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Rows lacking any required field, with the list of missing names.

    This only reports; it never changes what the processing job emits.
    """
    return articles.withColumn("missing", missing_fields(fields)).where(F.size("missing") > 0)


def document_id(partition="partition", offset="offset", pos="pos", topic: str = RAW_TOPIC) -> Column:
    """A document identity tied to the source message, stable across replays."""
    return F.concat_ws(":", F.lit(topic), F.col(partition).cast("string"), F.col(offset).cast("string"), F.col(pos).cast("string"))


def to_documents(processed: DataFrame, *extra) -> DataFrame:
    """Store documents of processed records, one per row, repeated ids kept."""
    return processed.select(document_id().alias("_id"), *FIELDS, "processed", *extra)


def to_messages(processed: DataFrame) -> DataFrame:
    """Processed-topic messages: key from the payload id, value the JSON record."""
    return processed.select(
        "partition", "offset", "pos", article_key("id").alias("key"), encode_value().alias("value")
    )
