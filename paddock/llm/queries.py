"""Jobs that apply the operators to whole tables: functions of (spark, folder of tables)."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.html_text import extract_text
from paddock.llm.inner_product import inner_product_search
from paddock.llm.jaccard_join import ngram_jaccard_join
from paddock.llm.kneser_ney import kneser_ney_scores
from paddock.llm.line_quality import score_quality
from paddock.llm.manifest import build_manifest, digest, folded
from paddock.llm.multi_index import nearest_neighbours
from paddock.llm.perspectives import rotate_perspectives
from paddock.llm.raking import calibrated_sample
from paddock.llm.repeated_passages import remove_repeats
from paddock.llm.url_templates import LOWER, UPPER, judge_urls
from paddock.llm.whitening import whiten
from paddock.llm.window_packing import pack_documents

# A document passes as good from this score on.
GOOD = 0.3
# Shares of the tokens that languages and sources should have in the mixture.
MIXTURE = {"lang": pd.Series({"en": 0.56, "de": 0.16, "fr": 0.16, "es": 0.12}),
           "source": pd.Series({f"src{i}": 0.05 for i in range(20)})}

# Hosts and starts of paths that are known to be wanted or not.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def fold(id_column: str, folds: int) -> Column:
    """A row's fold, from a checksum of its id, so that it stays the same from run to run."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the view of each participant, with the spans to learn from."""
    return rotate_perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all of them."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), lambda vec_id: vec_id % 100 == 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a trigram model of six sevenths of the documents."""
    return kneser_ney_scores(spark.read.parquet(f"{folder}/documents.parquet"), fold("doc_id", 7) == 2, order=3)


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    return inner_product_search(spark.read.parquet(f"{folder}/embeddings.parquet"), lambda vec_id: vec_id % 50 == 0)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share four fifths of their five-word passages, as classes."""
    return ngram_jaccard_join(spark.read.parquet(f"{folder}/documents.parquet"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's topic, weight and chance to be kept in a mixture with set shares of sources and languages and flatter topics."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return calibrated_sample(docs, targets=MIXTURE).select("doc_id", "source", "lang", "mixture.*")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Quality labels of four fifths of the documents; the others are held out to measure the classifier."""
    return spark.read.parquet(f"{folder}/labels.parquet").where(fold("doc_id", 5) != 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from the labels that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_quality(docs, training_labels(spark, folder)).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("good").alias("score"),
        (F.col("good") >= GOOD).cast("int").alias("predicted"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once passages of 100 bytes that occurred before are removed."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).select(
        "doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of up to 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_file())


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page allowed or blocked by its address."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four main components of all distinct ones."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet")).select(
        "vec_id", "n", F.expr("try_cast(deviation AS long)").alias("deviation"), "identity_error", F.inline("components")).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a hash tree, with a fifth of the texts altered to show that the tree finds them."""
    altered = F.when(fold("doc_id", 5) == 0, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    manifest = build_manifest(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id", "source", "lang", "n_chars", "text"],
                              changed={"text": altered})
    siblings = F.array_join(F.transform("above", lambda side: F.concat(side["left"], side["right"])), "")
    return manifest.select("doc_id", "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"),
                           folded(F.col("seen"), F.col("above")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
