"""The corpus pipeline on small tables. All texts are made up."""

import random

from pyspark.sql import functions as F

import corpus_pipeline as P
from ordermill.llm import quality


def test_stages(spark, scratch):
    rng = random.Random(1)
    vocabulary = [f"{a}{b}" for a in ("ta", "lo", "mi", "ke", "su", "pa") for b in ("ra", "n", "ble", "to", "x", "vi")]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(30, 90))) for _ in range(400)]
    leak = " ".join(rng.choices(vocabulary, k=12))
    bad = [t.replace(" ", "$$$ ") for t in texts[:80]]
    clean = texts[80:]
    docs = list(enumerate(bad + clean)) + [(1000, clean[5]), (1001, clean[5]), (1001, clean[5]), (1002, "ta " + leak), (None, clean[7]), (1003, None)]
    rows = [(i, t, "en", f"s{(i or 0) % 3}", len(t or ""), "x", 1, "y", 2, 3) for i, t in docs]
    columns = "doc_id long, text string, lang string, source string, n_chars long, row string, copies int, quality string, fp int, shard int"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 80), 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs = P.read(spark, scratch, "documents")
    good = P.drop_low_quality(spark, docs, scratch)
    kept = {r.doc_id for r in good.collect()}
    assert len(kept & set(range(80))) <= 2 and set(range(80, 400)) <= kept
    unique = P.drop_near_duplicates(spark, good, scratch)
    ids = [r.doc_id for r in unique.collect()]
    assert len(ids) == len(set(ids)) and not {1000, 1001, None} & set(ids) and set(range(80, 400)) <= set(ids)
    apart = P.drop_contaminated(spark, unique, scratch)
    assert {r.doc_id for r in apart.collect()} == set(ids) - {1002}
    assert apart.columns == unique.columns == docs.columns

    result = P.run(spark, scratch)
    found = result.collect()
    assert result.columns == docs.columns and {r.doc_id for r in found} <= set(ids) - {1002}
    # Columns that share a name with the stages' own come through unchanged; only `shard` is replaced.
    assert {(r.row, r.copies, r.quality, r.fp) for r in found} == {("x", 1, "y", 2)} and len({r.shard for r in found}) > 20
    empty = docs.where("doc_id < 0")
    for _, stage in P.STAGES:
        assert stage(spark, empty, scratch).count() == 0


def test_quality_stage_drops_what_the_classifier_rejects(spark, monkeypatch):
    scored = lambda docs, labels, name, *args, **options: docs.withColumn(name, F.struct((F.col("doc_id") / 10).alias("score")))
    monkeypatch.setattr(P, "add_quality", scored)
    monkeypatch.setattr(quality, "add_quality", scored)
    monkeypatch.setattr(P, "read", lambda *_: None)
    docs = spark.range(11).select(F.col("id").alias("doc_id"), *[F.lit("").alias(c) for c in ("text", "lang", "source", "n_chars")])
    left = {r.doc_id for r in P.drop_low_quality(spark, docs, "").collect()}
    assert left == {r.doc_id for r in quality.quality_scores(docs, None).where("keep").collect()}
