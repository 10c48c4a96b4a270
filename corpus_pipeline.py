"""Clean a corpus and pack it for training, in five stages.

Each stage is a function of a session, the documents that the stage before
it kept, and the folder of the stored tables.  All but the last return
documents with the columns they came with.  ``run`` stores the result of
each stage as Parquet, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse import runtime
from fieldhouse.llm import decontamination, language, lines, near_duplicates, packing
from fieldhouse.llm.tables import BENCHMARK, documents
from fieldhouse.sources.tables import read_table

WINDOW = 10  # words in a row that show benchmark text


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without any
    letter.  The model learns from the documents that name theirs; if none
    does, every text with letters stays.  No text with letters is dropped for
    the language or the score that the model gives it."""
    model = language.fit(docs.select("text", "lang", F.col("doc_id").alias("key")))
    if not model.languages:
        return docs.where(language.has_letters(F.col("text")))
    return language.predict(docs, model).where(F.col("lang_pred") != language.UNDETERMINED).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove long lines that at least five documents share, except from the
    last document that has them."""
    changed = F.col("n_dropped") > 0
    return (
        lines.drop_shared_lines(docs)
        .withColumn("text", F.when(changed, F.col("kept_text")).otherwise(F.col("text")))
        .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
        .select(*docs.columns)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the last document of each group of near duplicates, which is also
    the one that the stage before left a shared line in."""
    return near_duplicates.keep_one(docs, last=True).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item.
    Items of fewer words are no evidence: clean documents hold them too."""
    items = read_table(spark, root, BENCHMARK).where(F.size(decontamination.words(F.col("text"))) >= WINDOW)
    found = decontamination.contamination(docs, items, WINDOW)
    return found.where(~F.col("contaminated")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of at most 1024 ids, none of which needs padding."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("shared_lines", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_text", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents and return the sequences."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        path = runtime.scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
