"""Decoding of stored metadata-service replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinemetric.schemas import LOOKUP_FIELDS

# The sentinel the service and the movies table use for "no value".
NOT_AVAILABLE = "N/A"


def framed_reply(body: Column) -> Column:
    """Body read as the first element of a JSON array; see ``reply_object``."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    framed = F.concat(F.lit("["), body, F.lit(',{"end":"'), F.sha2(body, 256), F.lit('"}]'))
    return F.from_json(framed, "array<map<string,string>>", strict)


def reply_object(body: Column, read: Column | None = None) -> Column:
    """Body parsed as a JSON object of texts; NULL when it is not an object.

    Non-string members keep their JSON text, and an explicit JSON null stays a
    key with a NULL value, so an absent member can be told from a null one.
    The body is read as the first of two array elements. The second holds a digest
    of the body, which no body can contain, so a body that closes the array itself
    or goes on after its object is refused. ``read`` is a column that holds
    ``framed_reply(body)`` already, so that the text is parsed only once.
    """
    read = framed_reply(body) if read is None else read
    end = F.try_element_at(F.try_element_at(read, F.lit(2)), F.lit("end"))
    whole = (F.size(read) == 2) & (end == F.sha2(body, 256))
    return F.when(whole, F.try_element_at(read, F.lit(1)))


def reply_hit(status: Column, obj: Column) -> Column:
    """True for status 200 with a ``Response`` member equal to the string "True"."""
    return F.coalesce(
        (status == 200) & (F.try_element_at(obj, F.lit("Response")) == "True"),
        F.lit(False),
    )


def reply_field(obj: Column, hit: Column, name: str) -> Column:
    """A member's text on a hit; ``N/A`` when absent or on a miss; NULL for JSON null."""
    present = hit & F.map_contains_key(obj, F.lit(name))
    return F.when(present, F.try_element_at(obj, F.lit(name))).otherwise(F.lit(NOT_AVAILABLE))


def decoded_columns(status: Column, obj: Column) -> list[Column]:
    """``hit`` and the six metadata fields for a reply's status and parsed body."""
    hit = reply_hit(status, obj)
    return [hit.alias("hit")] + [reply_field(obj, hit, f).alias(f) for f in LOOKUP_FIELDS]
