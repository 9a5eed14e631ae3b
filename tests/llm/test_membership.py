from pyspark.sql import functions as F

from tradebook.llm.membership import mark_possible


def test_keys_always_pass_and_most_others_do_not(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("h")).union(spark.sql("SELECT -1L, NULL"))
    marked = mark_possible(rows, "h", rows.filter("id % 100 = 0").select("h"))
    assert marked.columns == ["id", "h", "possible"]
    found = {r.id for r in marked.filter("possible").collect()}
    assert found >= set(range(0, 20_000, 100)) and len(found) < 230
    assert marked.count() == 20_001
    assert mark_possible(rows, "h", rows.limit(0)).filter("possible").count() == 0
