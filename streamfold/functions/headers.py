"""Record header functions. Headers are an ordered list of (name, bytes); names may repeat."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfold.functions.text import utf8_text
from streamfold.sources.topics import HEADER

NO_REPLY = "NO"  # return_topic value meaning a one-way request
RETURN_TOPIC = "return_topic"
CORRELATION_ID = "correlation_id"
REPLY_TOPIC_PREFIX = "rpc-replies-"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def header_last_bytes(headers: Column | str, name: str) -> Column:
    """Value bytes of the last header named exactly ``name``; null when there is none."""
    matching = F.filter(_col(headers), lambda h: h["key"] == F.lit(name))
    return F.try_element_at(matching, F.lit(-1))["value"]


def header_last(headers: Column | str, name: str) -> Column:
    """Text of the last header named exactly ``name``; null if none or if its value is null."""
    return utf8_text(header_last_bytes(headers, name))


def header(name: str, value: Column) -> Column:
    """One header entry with a text or bytes value."""
    return F.struct(F.lit(name).alias("key"), value.cast("binary").alias("value"))


def headers_of(*entries: Column) -> Column:
    """A header list from header entries, in the given order."""
    return F.array(*entries).cast(T.ArrayType(HEADER))


def no_headers() -> Column:
    """An empty header list."""
    return F.array().cast(T.ArrayType(HEADER))


def header_count(headers: Column | str) -> Column:
    """Number of header entries of a record."""
    return F.size(_col(headers))


def reply_route(headers: Column | str) -> Column:
    """Reply topic from the ``return_topic`` header; null if absent, null, or exactly ``NO``."""
    return F.nullif(header_last(headers, RETURN_TOPIC), F.lit(NO_REPLY))


def fixed_reply_route(topic: Column | str) -> Column:
    """The typed worker's rule: reply on ``<topic>_return`` whatever the headers say."""
    return F.concat(_col(topic), F.lit("_return"))
