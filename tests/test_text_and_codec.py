"""Token rule, UTF-8 handling, JSON Task/TaskStatus codecs and 8-byte counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfold.functions import codec, text


def _tokens(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(text.word_tokens("t")).collect()]


def test_word_tokens_follow_the_java_split_rule(spark):
    got = _tokens(spark, ["Hello world", "hello, streams world!", " hello", "!!!", "", "Café", None, "a_b 1.5\tX\r\n"])
    assert got == [["hello", "world"], ["hello", "streams", "world"], ["", "hello"], [], [""], ["caf"], None,
                   ["a_b", "1", "5", "x"]]


def test_invalid_utf8_is_replaced_and_located(spark):
    # deliberately corrupted byte strings, made up for the test: a stray byte,
    # an encoded surrogate and an overlong slash
    rows = [(b"a\xffb",), (b"\xed\xa0\x80",), (b"\xc0\xaf",), ("caf\u00e9".encode(),), (b"",), (None,)]
    df = spark.createDataFrame(rows, "b binary")
    out = df.select(text.utf8_text("b").alias("t"), text.is_valid_utf8("b").alias("ok"),
                    text.first_invalid_utf8_byte(F.col("b")).alias("bad")).collect()
    assert [r.t for r in out] == ["a\ufffdb", "\ufffd" * 3, "\ufffd" * 2, "caf\u00e9", "", None]
    assert [r.ok for r in out] == [False, False, False, True, True, None]
    assert [r.bad for r in out] == [1, 0, 0, -1, -1, None]


def test_upper_worker(spark):
    df = spark.createDataFrame([("echo:item-1",), ("error:item-2",), ("stra\u00dfe",), (None,), ("Error:x",)], "v string")
    got = [r[0] for r in df.select(text.upper_worker(F.col("v").cast("binary"))).collect()]
    assert got == ["ECHO:ITEM-1", None, "STRASSE", None, "ERROR:X"]


def test_decode_task_cases(spark):
    values = ['{"id":"t1","action":"TEST","state":"INITIAL"}', '{"id":"t2","worker":"1","extra":5}', "{}",
              None, "", "null", " null ", '{id:"t3",worker:1.50}', '{"worker":1}', '{"state":"A","state":"B"}',
              '{"State":"X","state":"Y"}', '{"worker":true,"x":{"worker":7,"y":[1,2.50]}}',
              '{"action":"a: 1, b\\"2, 3"}', '{"id":"\\u00e9t\u00e9"}']
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [None if r.t is None else tuple(r.t) for r in df.select(codec.decode_task("v").alias("t")).collect()]
    assert got == [("t1", "TEST", "INITIAL", None), ("t2", None, None, "1"), (None, None, None, None),
                   None, None, None, None, ("t3", None, None, "1.50"), (None, None, None, "1"),
                   (None, None, "B", None), (None, None, "Y", None), (None, None, None, "true"),
                   (None, "a: 1, b\"2, 3", None, None), ("\u00e9t\u00e9", None, None, None)]


# malformed JSON values, made up for the test
@pytest.mark.parametrize("bad", ["{bad", '[{"id":"a"}]', '"text"', '{"id":{"a":1}}', '{"worker":[1]}',
                                 '{"id":"a"} trailing', '{"id":"a"}{"id":"b"}', '{"id":"a"} junk }', '{"id":"a"},{"id":"b"}',
                                 '{"id":"a"}} x}', '{"id":"a"}] x}',
                                 '{"id":"a"},"b":1', '{"id":"a"},"value":{"id":"b"}', '{"id":"a"} , b:1'])
def test_malformed_task_fails_the_job(spark, bad):
    df = spark.createDataFrame([(bad,)], "v string")
    with pytest.raises(Exception):
        df.select(codec.decode_task("v")).collect()


# malformed JSON values, made up for the test
@pytest.mark.parametrize("bad", ['{"state":{"x":1},"tasks":[]}', '{"tasks":[{"id":{"x":1}}]}', '{"tasks":[{"id":"a"},{"worker":[1]}]}',
                                 '{"tasks":[]}{"tasks":[]}'])
def test_malformed_status_fails_the_job(spark, bad):
    df = spark.createDataFrame([(bad,)], "v string")
    with pytest.raises(Exception):
        df.select(codec.decode_status("v")).collect()


def test_strings_that_look_nested_are_kept(spark):
    df = spark.createDataFrame([('{"id":"{not json","action":"[x]"}',)], "v string")
    assert tuple(df.select(codec.decode_task("v")).first()[0]) == ("{not json", "[x]", None, None)


def test_decode_status_tells_absent_from_null_tasks(spark):
    values = ['{"id":"a"}', '{"id":"a","tasks":null}', None,
              '{"id":"b","state":"OK","tasks":[{"id":"b","worker":"1"},{"worker":2.50,"worker":"3"}]}']
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(codec.decode_status("v").alias("s")).collect()
    assert got[0].s.tasks == [] and got[1].s.tasks is None and got[2].s is None
    assert [tuple(t) for t in got[3].s.tasks] == [("b", None, None, "1"), (None, None, None, "3")]


def test_encode_task_omits_nulls_and_round_trips(spark):
    values = ['{"id":"t2","worker":"1","extra":5}', "{}", None, '{"id":"x","action":"<&>","state":"s","worker":"w"}']
    df = spark.createDataFrame([(v,) for v in values], "v string")
    enc = df.select(codec.encode_json(codec.decode_task("v")).alias("j"))
    assert [r.j for r in enc.collect()] == ['{"id":"t2","worker":"1"}', "{}", None,
                                            '{"id":"x","action":"<&>","state":"s","worker":"w"}']
    again = enc.select(codec.decode_task("j").alias("t")).collect()
    first = df.select(codec.decode_task("v").alias("t")).collect()
    assert again == first


def test_long_codec(spark):
    df = spark.createDataFrame([(3,), (-1,), (None,), (2**63 - 1,), (-(2**63),)], "n long")
    enc = df.select("n", codec.encode_long("n").alias("b"))
    rows = enc.select("n", F.hex("b").alias("h"), codec.decode_long("b").alias("back")).collect()
    assert rows[0].h == "0000000000000003" and rows[1].h == "FFFFFFFFFFFFFFFF" and rows[2].h is None
    assert all(r.n == r.back for r in rows)
    odd = spark.createDataFrame([(bytes(4),), (bytes(9),)], "b binary").select(codec.decode_long("b")).collect()
    assert [r[0] for r in odd] == [None, None]


def test_json_of_any_schema(spark):
    kind = T.StructType.fromDDL("name string, size long, price double, tags array<string>, owner struct<id: string, age: int>, more map<string, int>")
    values = ['{name: "a", "size": 12345678901, "price": 1.5, "tags": ["x", 2.50, "{y"], "owner": {"id": 7, "age": 8}, "more": {"k": 9}, "other": [1]}',
              '{"name": null}', "null", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string").coalesce(1)
    got = [r[0] for r in df.select(codec.decode_json("v", kind)).collect()]
    assert got[0].asDict(recursive=True) == {"name": "a", "size": 12345678901, "price": 1.5, "tags": ["x", "2.50", "{y"],
                                             "owner": {"id": "7", "age": 8}, "more": {"k": 9}}
    assert tuple(got[1]) == (None,) * 6 and got[2:] == [None] * 3
    for bad in ('{"size": "many"}', '{"tags": [{"x": 1}]}', '{"owner": {"id": [1]}}', '{"name": "a"} {}', '{"tags": "x"}'):
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "v string").select(codec.decode_json("v", kind)).collect()
