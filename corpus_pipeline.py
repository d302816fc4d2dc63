"""Turn a table of raw documents into packed training sequences.

Each stage takes all documents that the one before kept: toxic documents go,
one document of each group of similar texts stays, credentials are masked,
sources are mixed to target weights, and the result is packed into sequences.
Every stage but the last returns the columns of the documents it was given, also
those that are named like an operator's own. A NULL text is kept until sources are
mixed; a document without words adds nothing to a mix and goes there.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm import near_texts, packing, quality_rules, secrets, source_mix, toxicity
from cellar.session import materialize

TOXIC_FROM = 0.7
SOURCE_WEIGHTS = [5, 2, 1]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score clears; the model learns from the folder's labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~toxicity.held_out(F.col("doc_id")))
    scored = toxicity.score(docs, toxicity.fit(docs, labels), into="__toxicity")
    return scored.where(F.col("__toxicity.score") < TOXIC_FROM).select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return near_texts.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every credential replaced by a mark.

    What was found is stored first. In one pass, each task would keep two Python workers, which hold their memory
    through the stages that follow.
    """
    found = materialize(secrets.find_secrets(docs, into="__secrets"))
    masked = found.withColumn("text", secrets.redact(F.col("text"), F.col("__secrets")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each time that the mix takes a document; a document may be taken in part."""
    rated = quality_rules.rate(docs, into="__rating")
    mixed = source_mix.mix(rated, SOURCE_WEIGHTS, quality=F.col("__rating.quality"),
                           n_words=F.col("__rating.n_words"), into="__mix")
    return source_mix.copies(mixed, mix="__mix").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their place in the sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar texts", drop_similar),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
