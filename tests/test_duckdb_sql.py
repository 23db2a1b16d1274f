"""Jobs compared with the same results written as DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from streamfold.plans import messaging, tasks, topics, words

CASES = [
    ("partition_offsets", topics.partition_offsets, topics.PARTITION_OFFSETS_SQL),
    ("out_of_order_records", topics.out_of_order_records, topics.OUT_OF_ORDER_RECORDS_SQL),
    ("topic_key_skew", topics.topic_key_skew, topics.TOPIC_KEY_SKEW_SQL),
    ("count_by_key", words.count_by_key, words.COUNT_BY_KEY_SQL),
    ("latest_by_key", words.latest_by_key, words.LATEST_BY_KEY_SQL),
    ("table_scan", words.table_scan, words.TABLE_SCAN_SQL),
    ("count_store_query", words.count_store_query, words.COUNT_STORE_QUERY_SQL),
    ("long_value_decode", words.long_value_decode, words.LONG_VALUE_DECODE_SQL),
    ("fan_out", tasks.fan_out, tasks.FAN_OUT_SQL),
    ("duplicate_replies", tasks.duplicate_replies, tasks.DUPLICATE_REPLIES_SQL),
    ("worker_reply_stats", tasks.worker_reply_stats, tasks.WORKER_REPLY_STATS_SQL),
    ("filter_initial", tasks.filter_initial, tasks.FILTER_INITIAL_SQL),
    ("console_feed", tasks.console_feed, tasks.CONSOLE_FEED_SQL),
    ("task_rollup", tasks.task_rollup, tasks.TASK_ROLLUP_SQL),
    ("tasks_without_replies", tasks.tasks_without_replies, tasks.TASKS_WITHOUT_REPLIES_SQL),
    ("task_completion_summary", tasks.task_completion_summary, tasks.TASK_COMPLETION_SUMMARY_SQL),
    ("orphan_replies", tasks.orphan_replies, tasks.ORPHAN_REPLIES_SQL),
    ("task_status_changelog", tasks.task_status_changelog, tasks.TASK_STATUS_CHANGELOG_SQL),
    ("task_reply", tasks.task_reply, tasks.TASK_REPLY_SQL),
    ("status_latest", tasks.status_latest, tasks.STATUS_LATEST_SQL),
    ("rekey", tasks.rekey, tasks.REKEY_SQL),
    ("scatter_gather", tasks.scatter_gather, tasks.SCATTER_GATHER_SQL),
    ("status_feed", tasks.status_feed, tasks.STATUS_FEED_SQL),
    ("status_history", tasks.status_history, tasks.STATUS_HISTORY_SQL),
    ("topic_compaction", tasks.topic_compaction, tasks.TOPIC_COMPACTION_SQL),
    ("topic_dedup", topics.topic_dedup, topics.TOPIC_DEDUP_SQL),
    ("json_decode_nested", tasks.json_decode_nested, tasks.JSON_DECODE_NESTED_SQL),
    ("stamp_requests", messaging.stamp_requests, messaging.STAMP_REQUESTS_SQL),
    ("reply_records", messaging.reply_records_job, messaging.REPLY_RECORDS_SQL),
    ("header_inventory", messaging.header_inventory, messaging.HEADER_INVENTORY_SQL),
    ("header_last", messaging.header_last, messaging.HEADER_LAST_SQL),
    ("reply_route", messaging.reply_route, messaging.REPLY_ROUTE_SQL),
    ("correlate_replies", messaging.correlate_replies, messaging.CORRELATE_REPLIES_SQL),
    ("unanswered_requests", messaging.unanswered_requests, messaging.UNANSWERED_REQUESTS_SQL),
    ("stray_rpc_replies", messaging.stray_rpc_replies, messaging.STRAY_RPC_REPLIES_SQL),
]
TABLES = ["lines_topic", "counts_topic", "tasks_topic", "status_topic", "returns_topic", "requests_topic",
          "replies_topic", "lookup_words"]


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not found")
    return path


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_duckdb_sql(spark, folder, name, job, sql):
    sf_small = folder
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_small, t + '.parquet')}')")
    expected = sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)
    df = job(spark, sf_small)
    got = sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)
    assert got == expected
