"""From raw documents to training tokens, in five stages.

Each stage takes a session, the documents that the stage before it kept and the folder
of the other tables, and returns a DataFrame.  ``run`` writes every stage's result to the
shared folder and gives the next one the stored copy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, jobs, mixing, passages, simhash
from tidewater.llm.common import read_table
from tidewater.session import new_run_dir

# The mix has one and a half times the words of its documents; no document comes more than twice.
SHARE = 1.5
MAX_EPOCHS = 2.0

# Sources are weighed by this power of their size, which favours small ones.
TEMPERATURE = 0.8


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality model finds good."""
    kept = jobs.graded(spark, docs, sf_dir).where(F.col("tail_probability") >= jobs.LEAST_CHANCE)
    return kept.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document, by id, of each group of near duplicates.

    Of rows with the same id one stays, the least by its other columns.  Rows without an id
    all stay, as none of them can be told to be first.
    """
    others = F.struct(*(c for c in docs.columns if c != "doc_id"))
    single = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(others).alias("row")).select("doc_id", "row.*")
    first = simhash.near_duplicates(single).where("doc_id = component_id").select("doc_id")
    kept = single.join(first, "doc_id", "left_semi").select(*docs.columns)
    return kept.union(docs.where("doc_id is null"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has."""
    cut = passages.remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    size = F.sum(F.length("text")).cast("double")
    weights = docs.groupBy("source").agg(F.pow(size, TEMPERATURE).alias("weight"))
    mixed = mixing.mix_sources(docs, weights, SHARE, MAX_EPOCHS)
    repeated = mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document in the mix; fails if any do not decode to its text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode_and_decode(docs, tokenizer)
    differs = F.raise_error(F.format_string("the tokens of document %s do not decode to its text", F.col("doc_id").cast("string")))
    n_chars = F.when(F.col("exact"), F.length("decoded")).otherwise(differs.cast("int"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", n_chars.alias("n_chars")
    )


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
