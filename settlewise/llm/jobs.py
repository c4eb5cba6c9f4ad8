"""Runnable jobs: one function for each operator, taking a session and a data folder.

``root`` holds ``documents``, ``benchmark``, ``labels``, ``pages`` and
``embeddings`` as Parquet. Digests in the results let two runs, or two systems, be
compared without moving the texts. Vocabulary files lie in ``tokenizers``, by
default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.llm import near_duplicates as near
from settlewise.llm import clustering, contamination, fill_in_middle as fim, packing, substring_dedup, token_counts, token_files, tokenizing, toxicity, url_rules, vector_search, warc
from settlewise.session import cut_lineage, run_dir

END_OF_DOCUMENT = 2
END_OF_PACKED_DOCUMENT = 1


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _vocabulary(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's byte-level BPE ids and the text decoded from them, as digests."""
    ranks = _vocabulary("byte_bpe_50k.tiktoken", tokenizers)
    decoded = tokenizing.encode_and_decode(_table(spark, root, "documents"), ranks)
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def line_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of each document and of each of its lines, from one encoding of the whole text."""
    lines = token_counts.lines_as_parts(_table(spark, root, "documents"))
    return token_counts.count_part_tokens(lines, _vocabulary("byte_bpe_50k.tiktoken", tokenizers))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of 50 words that an earlier one holds."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, root, "documents"))
    words = F.trim(F.regexp_replace("text", r"[ \t-\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"), "removed")


def token_file_corpus(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the documents as flat token files and return each document's place and checksum, read back."""
    folder = run_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, root, "documents"), folder,
                                  _vocabulary("byte_bpe_50k.json", tokenizers), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies (five-word shingles, similarity 0.75); the smallest doc_id of each stays."""
    groups = near.near_duplicates(_table(spark, root, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels, chosen by checksum of the id, is held out of learning."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(docs, _table(spark, root, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.col("toxic").cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages: contaminated if these make up a twentieth of their words."""
    found = contamination.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        contamination.is_contaminated().alias("contaminated"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    return vector_search.nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write the pages as WARC archives and return each page's record as read back."""
    folder = run_dir(spark, "page_archive")
    warc.write_archives(_table(spark, root, "pages"), folder)
    # The result needs the payloads' sizes and digests only, so the payloads aren't shuffled.
    records = warc.read_records(spark, folder).withColumn("payload_bytes", F.length("payload").cast("long"))
    captures = warc.assemble_captures(records.drop("payload"))
    stored = cut_lineage(captures.select(
        "record_id", F.col("metadata.page_id").alias("page_id"), F.col("response.type").alias("record_type"),
        F.col("response.digest").alias("payload_digest"), F.col("response.refers_to").alias("original"),
        F.col("response.payload_bytes").alias("own_bytes")))
    originals = stored.filter("record_type = 'response'").select(
        F.col("record_id").alias("original"), F.col("page_id").alias("refers_to"), F.col("own_bytes").alias("full_bytes"))
    return stored.join(originals, "original", "left").select(
        "page_id", F.coalesce("own_bytes", "full_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        "refers_to")


URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to keep by their URL: listed rules first, then rules mined from their decisions."""
    return url_rules.judge_urls(_table(spark, root, "pages"), URL_RULES)


def middle_filling_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each document rearranged for fill-in-the-middle training, and the text restored from that, as digests."""
    cut = fim.fill_in_middle(_table(spark, root, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(fim.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in training sequences of 2048 tokens: the place and checksum of each piece."""
    pieces = packing.pack_documents(_table(spark, root, "documents"), _vocabulary("byte_bpe_50k.json", tokenizers),
                                    END_OF_PACKED_DOCUMENT)
    return pieces.select("doc_id", "start", (F.length("token_ids") / 4).cast("long").alias("length"),
                         F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each vector among 40, with its distance, the clusters' inertia and the centroid's digest."""
    assigned, centroids = clustering.cluster_vectors(_table(spark, root, "embeddings"))
    inertia = {row.cluster: row.inertia
               for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    described = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), ",".join(map(str, centroid))) for i, centroid in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid string")
    return assigned.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
