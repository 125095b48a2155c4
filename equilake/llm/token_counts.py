"""Token counts of texts, with a cache keyed by digests of the text and the tokenizer."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.llm.words import pieces
from equilake.session import run_dir, shared_dir
from equilake.sinks.tables import stage, table_exists
from equilake.sources.tables import read_table


@lru_cache(maxsize=2)
def tokenizer(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def token_counts(docs: DataFrame, model: bytes, cache: str, folder: str,
                 id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Count the tokens that a sentencepiece model gives for every whole text.

    Returns (id, n_bytes, n_tokens) for every row; null texts count as empty.
    Ids should occur once; rows that repeat an id and text are counted alike.
    ``cache`` is the path of a Parquet table of counts, made here if it is
    missing. Only distinct texts without a count for this very model are encoded,
    each once, and their counts are appended, so a later call on much the same
    texts encodes little. Other columns are ignored; an empty table gives an
    empty result. ``cache`` and ``folder`` must be shared by all executors.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(model).hexdigest()
    shared = spark.sparkContext.broadcast(model)
    plain = docs.select(F.col(id_column).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("content")
    keys = stage(plain.select("id", F.octet_length("text").cast("long").alias("n_bytes"), digest), folder)
    missing = keys.groupBy("content").agg(F.min("id").alias("id"))
    if table_exists(spark, cache):
        known = spark.read.parquet(cache).where(F.col("tokenizer") == version)
        missing = missing.join(known, "content", "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            counts = [len(x) for x in tokenizer(shared.value).encode(piece.column("text").to_pylist(), num_threads=1)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("content"), pa.array(counts, pa.int64())], names=["content", "n_tokens"])

    (plain.join(missing.withColumnRenamed("content", "wanted"), "id")
     .select("text", digest).mapInArrow(encode, "content binary, n_tokens long")
     .select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache))
    counts = (spark.read.parquet(cache).where(F.col("tokenizer") == version)
              .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
    return keys.join(stage(counts, folder), "content").select(F.col("id").alias(id_column), "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, data_dir: str, model: str = "piece_bpe_32k.model",
                          cache: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096.

    ``model`` is a file in the folder that the environment variable TOKENIZER_DIR
    names. ``cache`` is the table of counts, by default one in the shared folder
    that all runs use, so a later run encodes new texts only.
    """
    cache = cache or f"{shared_dir(spark)}/token-count-cache"
    with open(os.path.join(os.environ["TOKENIZER_DIR"], model), "rb") as file:
        counts = token_counts(read_table(spark, data_dir, "documents"), file.read(), cache, run_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
