"""Record codecs as column expressions: JSON Task / TaskStatus values and 8-byte counts.

Decoding follows the record decoder's rules: a null, empty or literal ``null``
value is a null record; otherwise the value is one JSON object whose field
names may be unquoted; fields match by exact, case-sensitive name; unknown
fields are ignored; a repeated field keeps its last value; a number or boolean
in a string field becomes its text as written. Anything else is malformed and
fails the job (``FAILFAST``).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfold.functions.text import bind, utf8_text

TASK_FIELDS = ("id", "action", "state", "worker")
TASK = T.StructType([T.StructField(n, T.StringType()) for n in TASK_FIELDS])
TASKS = T.ArrayType(TASK)
STATUS = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("action", T.StringType()),
     T.StructField("state", T.StringType()), T.StructField("tasks", TASKS)]
)

JSON_OPTIONS = {"allowUnquotedFieldNames": "true", "mode": "FAILFAST"}

# Bare numbers are quoted before parsing so that a number in a string field keeps
# its text as written ("1.50", not "1.5"). One pass tags every token: strings
# and bare words are kept (group 1), numbers are wrapped in marks (group 2);
# a second pass drops the empty mark pairs left after kept tokens and turns the
# remaining marks into quotes. The mark is a control character, which valid
# JSON never holds outside an escape.
_MARK = "\u0001"
_JSON_TOKEN = (
    r'("[^"\\]*+(?:\\.[^"\\]*+)*+"'
    r"|'[^'\\]*+(?:\\.[^'\\]*+)*+'"
    r"|[A-Za-z_$][A-Za-z0-9_$]*+)"
    r"|(-?[0-9][0-9.eE+-]*+)"
)
_NUMBER_HINT = r"[:\[,]\s*-?[0-9]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_text(value: Column | str) -> Column:
    """The JSON text of a record value, or null for a null, blank or literal ``null`` value."""
    def blank_to_null(text: Column) -> Column:
        bare = F.btrim(text, F.lit(" \t\r\n"))
        return F.when(bare.isNull() | (bare == "") | (bare == "null"), F.lit(None).cast("string")).otherwise(text)
    return bind(utf8_text(value), blank_to_null)


def quote_bare_numbers(text: Column) -> Column:
    """Rewrite bare JSON numbers as strings holding their exact text; strings are untouched."""
    def quote(t: Column) -> Column:
        marked = F.regexp_replace(t, _JSON_TOKEN, f"$1{_MARK}$2{_MARK}")
        quoted = F.regexp_replace(F.regexp_replace(marked, _MARK + _MARK, ""), _MARK, '"')
        return F.when(t.rlike(_NUMBER_HINT) & ~t.contains(_MARK), quoted).otherwise(t)
    return bind(text, quote)


# Name of the field that follows a value when it is parsed.
_END = "-- end of value --"
_MALFORMED = "malformed record: not one JSON object, or an object or array in a plain field"


def _with_leaves(kind: T.DataType, leaf: T.DataType) -> T.DataType:
    """``kind`` with ``leaf`` as the type of every plain field in it."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _with_leaves(f.dataType, leaf)) for f in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_with_leaves(kind.elementType, leaf))
    if isinstance(kind, T.MapType):
        return T.MapType(T.StringType(), _with_leaves(kind.valueType, leaf))
    return leaf


def _any_leaf(value: Column, kind: T.DataType, test: Callable[[Column], Column]) -> Column:
    """Whether ``test`` holds for any plain field in ``value``."""
    if isinstance(kind, T.StructType):
        return reduce(or_, [_any_leaf(value[f.name], f.dataType, test) for f in kind])
    if isinstance(kind, T.ArrayType):
        return F.coalesce(F.exists(value, lambda v: _any_leaf(v, kind.elementType, test)), F.lit(False))
    if isinstance(kind, T.MapType):
        return F.coalesce(F.exists(F.map_values(value), lambda v: _any_leaf(v, kind.valueType, test)), F.lit(False))
    return F.coalesce(test(value), F.lit(False))


def _one_object(text: Column, schema: T.StructType) -> Column:
    """``text`` parsed as exactly one JSON object, null for null.

    A parser stops at the end of the first object. The text is therefore parsed as
    the first field of an outer object whose second field comes after it: unless
    the parser gets there, the text holds something else and the job fails. Further
    fields after the object would pass there, but not as elements of an array, so texts that may have some are parsed as one too.
    """
    outer = T.StructType([T.StructField("value", schema), T.StructField(_END, T.BooleanType())])
    parsed = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(f',"{_END}":true}}')), outer, JSON_OPTIONS)
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(",true]")), T.ArrayType(T.StringType()), JSON_OPTIONS)
    alone = F.when(text.rlike(r"\}\s*,"), F.size(elements) == 2).otherwise(F.lit(True))
    return bind(parsed, lambda o: F.when(text.isNull() | (F.coalesce(o[_END], F.lit(False)) & alone), o["value"])
                .otherwise(F.raise_error(F.lit(_MALFORMED))))


def _decoded(text: Column, schema: T.StructType) -> Column:
    """A record of ``schema`` from the text of :func:`json_text` with its numbers quoted.

    All plain fields are first read as text. Spark reads an object in such a field as
    its JSON text too, so rows where some text starts with ``{`` or ``[`` are parsed again, as
    variants, to tell an object from a string that merely starts that way.
    """
    def check(record: Column) -> Column:
        suspect = _any_leaf(record, schema, lambda v: F.substring(v, 1, 1).isin("{", "["))
        again = F.from_json(text, _with_leaves(schema, T.VariantType()), JSON_OPTIONS)
        nested = bind(again, lambda a: _any_leaf(a, schema, lambda v: F.schema_of_variant(v).rlike("^(OBJECT|ARRAY)")))
        return (F.when(F.when(suspect, nested).otherwise(F.lit(False)), F.raise_error(F.lit(_MALFORMED)))
                .otherwise(record.cast(schema)))
    return bind(_one_object(text, _with_leaves(schema, T.StringType())), check)


def decode_json(value: Column | str, schema: T.StructType) -> Column:
    """JSON record value (bytes or text) to a struct of any ``schema``; null for a null record.

    ``schema`` may nest structs, arrays and maps with text keys. An object or array
    in a plain field fails the job, as does text that is no value of the field's type.
    """
    return bind(quote_bare_numbers(json_text(value)), lambda text: _decoded(text, schema))


def decode_task(value: Column | str) -> Column:
    """JSON Task value to ``struct<id, action, state, worker>``; null for a null Task."""
    return decode_json(value, TASK)


def decode_status(value: Column | str) -> Column:
    """JSON TaskStatus value to ``struct<id, action, state, tasks array<Task>>``.

    An absent ``tasks`` field gives an empty list, an explicit null gives null,
    and a null status gives null.
    """
    def parse(text: Column) -> Column:
        def shape(s: Column) -> Column:
            # As a variant, an absent field is null and an explicit null isn't.
            absent = F.from_json(text, "tasks variant", JSON_OPTIONS)["tasks"].isNull()
            tasks = F.when(s["tasks"].isNotNull(), s["tasks"]).when(absent, F.array().cast(TASKS))
            return F.when(s.isNotNull(), status_struct(s["id"], s["action"], s["state"], tasks))
        return bind(_decoded(text, STATUS), shape)
    return bind(quote_bare_numbers(json_text(value)), parse)


def encode_json(record: Column) -> Column:
    """Compact JSON of a struct in field order, null fields omitted; a null record gives null."""
    return F.to_json(record)


def task_struct(id_: Column, action: Column, state: Column, worker: Column) -> Column:
    """A Task struct (id, action, state, worker) from four columns, as strings."""
    return F.struct(id_.cast("string").alias("id"), action.cast("string").alias("action"),
                    state.cast("string").alias("state"), worker.cast("string").alias("worker"))


def status_struct(id_: Column, action: Column, state: Column, tasks: Column) -> Column:
    """A TaskStatus struct (id, action, state, tasks) from four columns."""
    return F.struct(id_.cast("string").alias("id"), action.cast("string").alias("action"),
                    state.cast("string").alias("state"), tasks.cast(TASKS).alias("tasks"))


def encode_long(n: Column | str) -> Column:
    """A bigint as 8 bytes, big-endian two's complement (3 is 0000000000000003)."""
    return F.unhex(F.lpad(F.hex(_col(n).cast("long")), 16, "0"))


def decode_long(b: Column | str) -> Column:
    """8 big-endian bytes as a signed bigint; null for null or any other length."""
    c = _col(b)
    return F.when(F.length(c) == 8, F.conv(F.hex(c), 16, -10).cast("long"))
