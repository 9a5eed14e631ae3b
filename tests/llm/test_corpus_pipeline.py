import random

from corpus_pipeline import STAGES, run


def test_every_stage_takes_effect(spark, table, tmp_path):
    rng = random.Random(9)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**7)}" for _ in range(n))
    passage, footer, text = fresh(30), "This footer line stands below very many documents", fresh(120)
    rows = [(i, f"{fresh(80)}\n{footer}", "en", f"s{i % 3}") for i in range(60)]
    rows += [(100, "too short", "en", "s0"), (101, text, "en", "s1"), (102, text + " end", "en", "s2")]
    rows += [(103, f"{fresh(60)} {passage} {fresh(60)}", "en", "s0"), (None, None), (104, fresh(70))]
    table("documents", rows).write.parquet(str(tmp_path / "documents.parquet"))
    table("benchmark", [(1, passage)]).write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in kept}
    assert ids <= {*range(60), 101, 104} and len(ids) > 30
    assert [r.doc_id for r in kept if footer in r.text] in ([], [59], [59] * 2, [59] * 3)

    documents = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in STAGES:
        assert stage(spark, documents, str(tmp_path)).columns == documents.columns
        assert stage(spark, documents.limit(0), str(tmp_path)).count() == 0
