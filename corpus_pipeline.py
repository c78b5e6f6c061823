"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, folder of tables) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.jaccard_join import ngram_jaccard_join
from paddock.llm.line_quality import score_quality
from paddock.llm.queries import GOOD, MIXTURE, training_labels, vocabulary_file
from paddock.llm.raking import calibrated_sample
from paddock.llm.repeated_passages import remove_repeats
from paddock.llm.shared import stage
from paddock.llm.window_packing import pack_documents

# The column in which operators put their findings; the documents' own columns may have any other name.
ADDED = "_found"


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out what the line classifier takes for poor text, and texts without words."""
    return score_quality(docs, training_labels(spark, folder), result=ADDED).where(F.col(ADDED) >= GOOD).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each class of near duplicates, keep the document with the smallest id, and one of the rows that repeat it."""
    others = ngram_jaccard_join(docs).where("doc_id <> class_id").select("doc_id")
    kept = docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    # Few ids repeat, so only their rows are compared by text.
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(
        kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that occurred before; documents of which nothing is left go.

    A character that a passage's edge cuts in two is removed whole.
    """
    rest = F.replace(F.make_valid_utf8(F.col(f"{ADDED}.kept").cast("string")), F.lit("\N{REPLACEMENT CHARACTER}"), F.lit(""))
    cut = remove_repeats(docs, result=ADDED)
    text = F.when(F.col(f"{ADDED}.n_removed") > 0, rest).otherwise(F.col("text"))
    return (cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
            .where("n_chars > 0").select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target shares."""
    return calibrated_sample(docs, targets=MIXTURE, result=ADDED).where(f"{ADDED}.kept").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
