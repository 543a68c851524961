"""Tests for looking rows up by a list of keys."""

from __future__ import annotations

from tripmart.llm.bloom import keep_listed


def test_listed_rows_are_kept_without_a_shuffle_of_their_texts(spark, capsys):
    rows = [(i if i % 1000 else None, f"text {i}") for i in range(40_000)] + [(3, "again")]
    docs = spark.createDataFrame(rows, "id long, text string")
    keys = spark.range(0, 40_000, 3).withColumnRenamed("id", "key")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # too little for the keys
    try:
        kept = keep_listed(docs, "id", keys, "key")
        assert sorted(map(tuple, kept.collect())) == sorted(r for r in rows if r[0] is not None and r[0] % 3 == 0)
        capsys.readouterr()
        kept.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
