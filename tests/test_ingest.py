"""JSON lines: lenient parsing, id filter, defaults, quarantine, typed decoding, file reading."""

import os

import pytest
from pyspark.sql import functions as F
from civicpulse.sources.lines import read_lines
from tests.helpers import lexicon

# Made-up crawl lines, including deliberately broken ones.
LINES = [
    '{"id":1,"date":"2021-03-24","tweet":"Gut.","partei":"FDP"}',
    '{"id":1,"date":"2021-03-24","tweet":"Gut.","partei":"FDP"}',
    '{"id":null,"date":"2021-03-24","tweet":"Gut.","partei":"FDP"}',
    '{"date":"2021-03-24","tweet":"Gut.","partei":"FDP"}',
    '{"id":2,"date":"2021-03-24"}',
    '{"id":3,"date":"2021-03-24","tweet":5,"partei":7}',
    '{"id":4,"date":"2021-03-24 00:10:00 CET"}',
    '{"id":5}',
    '{"id":6,"date":"2021-3-4"}',
    '{"id":7,"date":"2021-02-30"}',
    '{bad',
    '[{"id":1}]',
    '',
    '  \t',
    '{"id":8,"date":"2021-03-25","partei":"SPD","partei":"CDU"}',
    '  {"id":"9","date":"2021-03-26","tweet":"Schlecht!","hashtags":["a",1,"b"],"user_id":12}\r',
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([("f.jsonl", i + 1, v) for i, v in enumerate(LINES)],
                                 "file string, line_no long, value string")


def by_line(df, col):
    return {r["line_no"]: r[col] for r in df.collect()}


def test_read_lines_numbers_lines_across_blocks(spark, scratch):
    root = os.path.join(scratch, "crawl")
    os.makedirs(os.path.join(root, "sub"))
    contents = {
        "a.jsonl": [f'{{"id": {i}, "pad": "{"x" * 50}"}}' for i in range(400)],
        "sub/b.jsonl": ["", "  ", '{"id": 1}', "{bad"],
    }
    for name, rows in contents.items():
        with open(os.path.join(root, name), "w") as fh:
            fh.write("\n".join(rows) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        got = read_lines(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    seen = {(r["file"], r["line_no"]): r["value"] for r in got}
    assert len(seen) == len(got) == 404
    for name, rows in contents.items():
        for i, v in enumerate(rows):
            assert seen[(name, i + 1)] == v


def test_lines_are_numbered_without_moving_them(spark, scratch):
    # Made-up lines: one ends in a carriage return, one holds one in its middle.
    with open(os.path.join(scratch, "a.jsonl"), "w", newline="") as fh:
        fh.write('{"id":1}\r\n{"id":\r2}\n\n{"id":3}')
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        lines = read_lines(spark, scratch)
        got = lines.orderBy("line_no").collect()
        plan = lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [tuple(r) for r in got] == [("a.jsonl", 1, '{"id":1}\r'), ("a.jsonl", 2, '{"id":\r2}'), ("a.jsonl", 3, ""), ("a.jsonl", 4, '{"id":3}')]
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
