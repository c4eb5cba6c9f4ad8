"""From raw documents to training tokens, one stage after the other.

Each stage takes the session, the documents that its predecessor kept and the
folder with the other tables, and returns the documents it keeps. ``run``
writes each stage's result as Parquet below the shared checkpoint folder, so a
later stage never repeats an earlier one, and reads it back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.llm.contamination import find_contamination, is_contaminated
from settlewise.llm.near_duplicates import near_duplicates
from settlewise.llm.substring_dedup import remove_repeated_passages
from settlewise.llm.tokenizing import encode_and_decode
from settlewise.llm.toxicity import drop_toxic, fit_toxicity
from settlewise.session import run_dir


def toxicity(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the model learnt from the labels doesn't call toxic."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet")))


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    return docs.join(near_duplicates(docs).filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")


def repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds; null and repeated ids stay as they are."""
    others = [name for name in docs.columns if name not in ("doc_id", "text", "n_chars")]
    kept = remove_repeated_passages(docs, carried=others)
    n_chars = F.char_length("text").cast("long").alias("n_chars")
    return kept.select([F.col("carried")[name].alias(name) if name in others else n_chars if name == "n_chars" else name
                        for name in docs.columns])


def benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = find_contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet")).filter(is_contaminated())
    return docs.join(found.select("doc_id"), "doc_id", "left_anti")


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's byte-level BPE ids, and the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = encode_and_decode(docs, ranks)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                          F.col("decoded").cast("string").alias("text"))


STAGES = [("toxicity", toxicity), ("near_copies", near_copies), ("repeated_passages", repeated_passages),
          ("benchmark_passages", benchmark_passages), ("tokens", tokens)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; returns the last one's result."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
