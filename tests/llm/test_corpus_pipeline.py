"""The stages keep clean documents and their columns, and drop the others."""

import random

from corpus import made_up_documents, sentence
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, tmp_path):
    rows = [(i, t, "xx" if i is None or i % 2 else "yy") for i, t in made_up_documents()]
    benchmark_text = " ".join(rows[1][1].split()[:12]) + " kalomi retusa vonepi dura be"
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = docs.withColumn("source", F.lit("s")).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, benchmark_text)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    columns, kept = docs.columns, docs
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == columns and kept.dtypes == docs.dtypes
        path = f"{tmp_path}/{name}"
        kept.write.parquet(path)
        kept = spark.read.parquet(path)
        seen[name] = {r.doc_id for r in kept.collect()}
    assert not {300, 301, 302, 304} & seen["language"] and 305 in seen["language"]
    assert seen["shared_lines"] == seen["language"]
    assert {100, 200, 201, 202} & seen["near_duplicates"] == {202}
    assert seen["near_duplicates"] - seen["benchmark_text"] == {rows[1][0]}
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == len(seen["benchmark_text"])


def test_a_line_of_near_copies_survives_once(spark, tmp_path):
    """The line stays in the last document, which is also the one kept."""
    rng = random.Random(8)
    body, line = sentence(rng, 200), sentence(rng, 12)
    rows = [(i, f"{body} copy{i}\n{line}") for i in (3, 5, 1, 4, 2)] + [(9, sentence(rng, 50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    for name, stage in corpus_pipeline.STAGES[1:3]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    assert {r.doc_id: line in r.text for r in docs.collect()} == {5: True, 9: False}


def test_short_benchmark_items_drop_nothing(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, "a clean text with seven words"), (2, f"so {passage} it is")], "doc_id long, text string")
    spark.createDataFrame([(1, "Seven"), (2, "it is"), (3, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert [r.doc_id for r in corpus_pipeline.drop_benchmark_text(spark, docs, str(tmp_path)).collect()] == [1]


def test_documents_without_any_language_label_stay(spark, tmp_path):
    rows = [(1, "some words", None), (2, "été", None), (3, None, None), (4, "12 ...", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2}
