"""Plan checks: batch pipelines stay in the JVM and scans read only the columns they need."""

from __future__ import annotations

import pytest

from streamfold.plans import messaging, records, tasks, words


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [words.count_by_key, words.latest_by_key, records.json_decode,
                                 tasks.task_reply, messaging.correlate_replies, messaging.header_last])
def test_no_python_in_batch_pipelines(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


def test_scan_prunes_columns(spark, sf_small):
    plan = _plan(words.count_by_key(spark, sf_small))
    assert "ReadSchema: struct<key:binary,topic:string,partition:int,offset:bigint>" in plan


def test_word_count_aggregates_partially(spark, sf_small):
    plan = _plan(words.top_words(spark, sf_small))
    assert plan.count("HashAggregate") >= 2


@pytest.mark.parametrize("job", [words.word_count, words.top_words, words.word_count_changelog, tasks.scatter_gather,
                                 tasks.task_status_changelog, records.json_rewrite, messaging.request_reply])
def test_no_unkeyed_window(spark, sf_small, job):
    df = job(spark, sf_small)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "Window [" not in plan or "SinglePartition" not in plan
