"""Corpus jobs over the stored text tables.

Each job takes a session and the folder holding the tables, applies one
operator to the whole table and returns a row per document, page or piece.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse import runtime
from fieldhouse.llm import bpe, codebooks, decontamination, filters, language, lines, minhash, near_duplicates, packing, quality, repeats, tokens, urls
from fieldhouse.llm.tables import BENCHMARK, EMBEDDINGS, LABELS, PAGES, documents, held_out
from fieldhouse.sources.tables import read_table

URL_RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]


def _sha256(text: str):
    return F.sha2(F.col(text).cast("binary"), 256)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_string_removal(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document that a smaller one already has, in strings of
    50 bytes or more."""
    found = repeats.remove_repeats(documents(spark, root))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in 10-word benchmark windows."""
    found = decontamination.contamination(documents(spark, root).select("doc_id", "text"), read_table(spark, root, BENCHMARK))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Group and number of links of each document at 80% shared 5-grams."""
    return near_duplicates.near_duplicates(documents(spark, root)).drop("text_key")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    judged = urls.judge_urls(read_table(spark, root, PAGES).select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_token_counts(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Number of unigram tokens of each document."""
    docs = documents(spark, root).select("doc_id", "text")
    return tokens.count_tokens(docs, model_file or _tokenizer("piece_bpe_32k.model")).drop("text")


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped from each document because others share them."""
    kept = lines.drop_shared_lines(documents(spark, root).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256("kept_text").alias("kept_sha256"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = documents(spark, root).select("doc_id", "text").withColumn("held_out", held_out(F.col("doc_id")))
    labels = read_table(spark, root, LABELS).where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"))
    known = quality.labelled_texts(docs.where("not held_out"), labels.where(~held_out(F.col("doc_id"))))
    model = quality.fit(known.select("text", "label", F.col("doc_id").alias("key")))
    scored = quality.predict(docs, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, root: str, ranks_file: str | None = None) -> DataFrame:
    """Every document cut into sequences of at most 1024 token ids."""
    return packing.pack(documents(spark, root), ranks_file or _tokenizer("byte_bpe_50k.tiktoken")).drop("ids")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document, compared with an edit and a neighbour."""
    return minhash.fingerprint_edits(documents(spark, root))


def _language_model(docs: DataFrame) -> language.LanguageModel:
    train = docs.where(~held_out(F.col("doc_id")))
    return language.fit(train.select("text", "lang", F.col("doc_id").alias("key")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document."""
    docs = documents(spark, root).select("doc_id", "text", "lang")
    found = language.predict(docs.select("doc_id", "text"), _language_model(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove in each of their 120 orders, per source."""
    docs = documents(spark, root).select("doc_id", "text", "source")
    return filters.audit_orders(filters.count_failures(docs, read_table(spark, root, LABELS)))


def encoded_documents(spark: SparkSession, root: str, ranks_file: str | None = None) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    ranks_file = ranks_file or _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode(documents(spark, root).select("doc_id", "text"), ranks_file)
    return bpe.decode(encoded, ranks_file).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's four-byte code, its error and the error of its label."""
    coded, books = codebooks.compress(read_table(spark, root, EMBEDDINGS).select("vec_id", "embedding", "label"))
    coded = runtime.cut_lineage(coded)
    totals = runtime.lookup_side(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    numbers = ",".join(map(str, books.ravel().tolist()))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )
