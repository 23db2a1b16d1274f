"""Field inventory of JSON topics: every path and type that the values hold."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A string, or a field name without quotes and the colon after it.
_BARE_NAME = re.compile(r'"(?:[^"\\]|\\.)*"|([A-Za-z_$][A-Za-z0-9_$]*)(?=\s*:)', re.DOTALL)
_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", tuple: "object", list: "array"}


def field_paths(value: bytes | None) -> set[tuple[str, str]]:
    """The (path, type) pairs of one JSON object; none for a null, blank or literal ``null`` value.

    Repeated fields all count. Entries of a list have the list's path plus ``[]``. Anything but one object is an error.
    """
    text = (value or b"").decode("utf-8", "replace").strip(" \t\r\n")
    if text in ("", "null"):
        return set()
    quoted = _BARE_NAME.sub(lambda m: f'"{m[1]}"' if m[1] else m[0], text)
    # Objects become tuples of (name, value), so that repeated names stay.
    record = json.loads(quoted, object_pairs_hook=tuple, parse_int=float, strict=False)
    if not isinstance(record, tuple):
        raise ValueError("malformed record: not one JSON object")
    found, open_values = set(), [("", record)]
    while open_values:
        path, holder = open_values.pop()
        below = ((f"{path}.{name}" if path else name, v) for name, v in holder) if isinstance(holder, tuple) else (
            (f"{path}[]", v) for v in holder)
        for at, v in below:
            found.add((at, _TYPES[type(v)]))
            if isinstance(v, (tuple, list)):
                open_values.append((at, v))
    return found


def _count_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch and topic, the number of records that hold each (path, type)."""
    for batch in batches:
        counts = Counter((topic, *found) for topic, value in zip(batch["topic"], batch["value"]) for found in field_paths(value))
        # Half a surrogate pair can be escaped in JSON but isn't valid text.
        yield pd.DataFrame([(t, p.encode("utf-8", "replace").decode(), kind, n) for (t, p, kind), n in counts.items()],
                           columns=["topic", "path", "type", "records"])


def known_paths(record_type: T.DataType, path: str = "") -> list[str]:
    """Paths of the fields of ``record_type``, written as in the inventory."""
    if isinstance(record_type, T.ArrayType):
        return [f"{path}[]", *known_paths(record_type.elementType, f"{path}[]")]
    if isinstance(record_type, T.StructType):
        names = {f"{path}.{f.name}" if path else f.name: f.dataType for f in record_type}
        return [p for name, kind in names.items() for p in (name, *known_paths(kind, name))]
    return []


def field_inventory(recs: DataFrame, record_type: T.StructType) -> DataFrame:
    """Per topic, path and type: the records holding it, and whether ``record_type`` has the path.

    Each batch is counted before the shuffle, so that only a few rows per task move, however many records there are.
    """
    found = recs.select("topic", "value").mapInPandas(_count_paths, "topic string, path string, type string, records long")
    return (found.groupBy("topic", "path", "type").agg(F.sum("records").alias("records"))
            .withColumn("known", F.col("path").isin(known_paths(record_type))))
