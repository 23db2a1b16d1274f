"""Text functions on record values: UTF-8 decoding, word tokens, the upper-case worker."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Separator runs for word tokens: Java's \W, which is ASCII-only, so every
# character other than [A-Za-z0-9_] separates words ("café" gives "caf").
WORD_SEPARATOR_RUN = r"\W+"
WORD_CHARACTER = r"\w"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a lambda variable.

    Catalyst does not share a subexpression between a CASE condition and its
    branches, so a value referenced in several branches would be computed once
    per use. A one-element ``transform`` is a let-binding: the value is
    computed once per row. The lambda runs interpreted, so this pays off only
    for expensive values such as a JSON parse, not for cheap string functions.
    """
    return F.transform(F.array(value), body)[0]


def utf8_text(value: Column | str) -> Column:
    """Bytes as text; each invalid UTF-8 sequence becomes U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_valid_utf8(value: Column | str) -> Column:
    """True when the bytes are valid UTF-8 (overlong forms and surrogates are not); null for null."""
    return F.is_valid_utf8(_col(value).cast("string"))


def word_tokens(text: Column | str) -> Column:
    """Lower-cased word tokens of a text, as an array.

    The split follows the word-character rule of a Java ``split("\\W+")``:
    an empty text gives one empty word, a text without word characters gives
    none, a leading separator yields one empty word and trailing empty pieces
    are dropped. A null text gives null (no tokens).
    """
    t = F.lower(_col(text))
    pieces = F.split(F.rtrim(F.regexp_replace(t, WORD_SEPARATOR_RUN, " ")), " ")
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(~t.rlike(WORD_CHARACTER), F.array().cast(T.ArrayType(T.StringType())))
        .otherwise(pieces)
    )


def utc_day(timestamp: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(_col(timestamp)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def upper_worker(value: Column | str, skip_prefix: str = "error:") -> Column:
    """The sample worker function: the value text upper-cased, null for null or a skipped prefix.

    ``upper`` uses full case mapping, so "straße" gives "STRASSE".
    """
    text = utf8_text(value)
    return F.when(text.isNull() | text.startswith(skip_prefix), F.lit(None).cast("string")).otherwise(F.upper(text))


def _first_invalid_byte_udf():
    """Build the helper as a closure, so it ships with the job rather than by module import."""
    def first_bad(raw) -> int | None:
        if raw is None:
            return None
        try:
            bytes(raw).decode("utf-8")
            return -1
        except UnicodeDecodeError as err:
            return err.start

    def run(values: pd.Series) -> pd.Series:
        return values.map(first_bad).astype("Int32")

    return F.pandas_udf(run, T.IntegerType())


def first_invalid_utf8_byte(value: Column | str) -> Column:
    """0-based index of the first byte that is not part of valid UTF-8; -1 when valid.

    Python's strict decoder rejects overlong forms, surrogates and stray
    continuation bytes. Apply it only to rows already known to be invalid.
    """
    return _first_invalid_byte_udf()(_col(value))
