"""Jobs that apply the corpus operators to whole tables.

Each job takes a session and the folder of the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, lexical, nearest, packing, passages, quality, simhash, webtext
from tidewater.llm.common import read_table

# Grades of rated documents: toxic, then of low quality, then good.
GOOD = 2

# A document is kept if it is at least this likely to be good.
LEAST_CHANCE = 0.5

# Tokens in a training sequence.
SEQUENCE_SIZE = 2048


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def graded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with grade columns, from a model fitted on the rated documents among them."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, GOOD)
    ratings = read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))
    return quality.grade_documents(docs, quality.train_on_ratings(docs, ratings), GOOD)


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade and chance of being good for every document, and whether to keep it."""
    docs = read_table(spark, data_dir, "documents")
    return graded(spark, docs, data_dir).select(
        "doc_id", "expected_grade", "tail_probability", (F.col("tail_probability") >= LEAST_CHANCE).alias("kept")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without the passages that earlier ones have, and where those were."""
    docs = passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = webtext.extract_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share the most telling words with each benchmark item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lexical.rank_documents(docs, read_table(spark, data_dir, "benchmark").select("item_id", "text"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens, with their digest, in as few training sequences as possible."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = packing.cut_documents(docs, tokenizer, SEQUENCE_SIZE)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_SIZE)
