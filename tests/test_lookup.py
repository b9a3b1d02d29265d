"""Size checks on tables held inside the plan."""

import pytest
from pyspark.sql import functions as F

from civicpulse.functions.lookup import LookupTooLarge, collect_bounded_values, inline_lookup, inline_lookups


def table(spark, n):
    return spark.range(n).select(F.concat(F.lit("w"), F.col("id").cast("string")).alias("k"),
                                 F.col("id").cast("int").alias("v"))


def test_oversized_tables_are_refused(spark):
    with pytest.raises(LookupTooLarge):
        inline_lookup(table(spark, 51), "k", "v", "int", max_entries=50)
    small, big = inline_lookups([(table(spark, 50), "k", "v", "int", None),
                                 (table(spark, 51), "k", "v", "int", None)], max_entries=50)
    assert small is not None and small.size == 50 and big is None
    with pytest.raises(LookupTooLarge):
        collect_bounded_values(table(spark, 11).select("k"), 10)


def test_repeated_keys_need_a_rule(spark):
    dup = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "k string, v int")
    with pytest.raises(ValueError):
        inline_lookup(dup, "k", "v", "int")
    merged = inline_lookup(dup, "k", "v", "int", combine=min)
    assert merged.entries() == {"a": 1}
