"""The pipeline from raw documents to token ids."""

import os

import corpus_pipeline
from panelkit.llm.decontamination import benchmark_matches


def test_every_stage_takes_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    docs, left = raw, [raw.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        left.append(docs.count())
        assert docs.dtypes == raw.dtypes
    assert left[0] > left[1] > left[2] > left[3] == left[4] > 0.7 * left[0]
    assert benchmark_matches(docs, spark.read.parquet(os.path.join(folder, "benchmark.parquet"))).count() == 0
    _, encode = corpus_pipeline.STAGES[-1]
    assert encode(spark, docs, folder).count() == left[4]


def test_missing_and_repeated_ids_hide_no_copy_and_no_leak(spark, tmp_path):
    # Made-up texts of ten different words each.
    text = lambda name: " ".join(f"{name}{k}" for k in range(10))
    spark.createDataFrame([(1, text("item"))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, text("a")), (None, text("a")), (9, text("b")), (7, text("b")), (None, text("b")), (7, text("c")),
            (None, text("item")), (5, text("item")), (5, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = lambda found: sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)
    single = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    clean = [(None, text("a")), (7, text("b")), (7, text("c")), (5, text("d"))]
    assert left(single) == sorted([*clean, (5, text("item"))], key=str)
    assert left(corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))) == sorted(
        [row for row in rows if row[1] != text("item")], key=str)
