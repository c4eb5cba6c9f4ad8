"""Benchmark passages in a corpus, found through a positional inverted index of the corpus.

Test items are cut into phrases of consecutive words. The corpus is indexed
for the rarest terms of each phrase only: a posting says at which word of
which document a term stands. Postings, moved back by the term's place in the
phrase, agree on where the phrase would start: all on one word for an exact
match, on neighbouring words for a proximity match. Only documents in which the
rarest terms agree are then compared with the whole phrase. Everything
runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewise.session import cut_lineage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # after lower-casing: ASCII other than letters and digits
RAREST = 3                # terms of a phrase looked up in the index
MOST_BROADCAST = 200_000  # terms sent to every task, some megabytes; a larger vocabulary is joined by shuffle


def words(text: Column) -> Column:
    """A text's words in order: runs of letters, digits and non-ASCII characters, A-Z in lower case; never null."""
    found = F.split(F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, UPPER.lower()), BETWEEN_WORDS)
    return F.filter(found, lambda word: word != "")


def phrases(items: DataFrame, size: int) -> DataFrame:
    """(phrase_id, phrase, item_ids): the distinct runs of ``size`` words of all items.

    An item with fewer words is one phrase, an item without words none.
    """
    of_item = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    cut = (of_item.filter("size(words) > 0").select("item_id", "words", F.explode(starts).alias("start"))
           .select("item_id", F.slice("words", F.col("start"), F.lit(size)).alias("phrase")))
    return cut.groupBy("phrase").agg(F.collect_set("item_id").alias("item_ids")).withColumn(
        "phrase_id", F.xxhash64("phrase"))


def _terms(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.posexplode(words(F.col("text"))).alias("position", "term"))


def _with_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings of the given terms: (term, doc_id, position)."""
    terms = cut_lineage(terms.select("term").distinct())
    return _terms(docs).join(F.broadcast(terms) if terms.count() <= MOST_BROADCAST else terms, "term")


def rarest_terms(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(phrase_id, offset, term): up to RAREST terms of each phrase that fill the fewest places in ``docs``."""
    places = wanted.select("phrase_id", F.posexplode("phrase").alias("offset", "term"))
    counts = _with_terms(docs, places).groupBy("term").agg(F.count("*").alias("n"))
    order = Window.partitionBy("phrase_id").orderBy(F.coalesce("n", F.lit(0)), "offset")
    return (places.join(counts, "term", "left").withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= RAREST).select("phrase_id", "offset", "term"))


def candidates(docs: DataFrame, wanted: DataFrame, slop: int = 0) -> DataFrame:
    """(doc_id, phrase_id, start, exact): where the rarest terms of a phrase meet.

    ``exact`` says that all of them stand at their places for a phrase from
    word ``start`` on. The other rows are proximity matches: each term is within
    ``slop`` words of its place.
    """
    rare = cut_lineage(rarest_terms(docs, wanted))
    index = cut_lineage(_with_terms(docs, rare))
    starts = index.join(rare, "term").select("doc_id", "phrase_id", (F.col("position") - F.col("offset")).alias("start"),
                                             "offset")
    n_terms = rare.groupBy("phrase_id").agg(F.count("*").alias("n_terms"))
    same = starts.groupBy("doc_id", "phrase_id", "start").agg(F.collect_set("offset").alias("offsets"))
    if not slop:
        return (same.join(n_terms, "phrase_id").filter(F.size("offsets") == F.col("n_terms"))
                .select("doc_id", "phrase_id", "start", F.lit(True).alias("exact")))
    near = Window.partitionBy("doc_id", "phrase_id").orderBy("start").rangeBetween(-slop, slop)
    together = F.size(F.array_distinct(F.flatten(F.collect_list("offsets").over(near))))
    return (same.withColumn("together", together).join(n_terms, "phrase_id")
            .filter(F.col("together") == F.col("n_terms"))
            .select("doc_id", "phrase_id", "start", (F.size("offsets") == F.col("n_terms")).alias("exact")))


def _covered(spans: Column) -> Column:
    """Words in the union of (start, end) spans."""
    state = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    grown = F.aggregate(
        F.array_sort(spans), state,
        lambda a, s: F.struct(F.greatest(a["end"], s["end"]).alias("end"),
                              (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0)))
                              .cast("long").alias("n")))
    return grown["n"]


def find_contamination(docs: DataFrame, items: DataFrame, size: int = 13, slop: int = 0) -> DataFrame:
    """Words of each document that lie in a phrase of a test item: one row per document.

    ``docs`` has doc_id (unique) and text, ``items`` has item_id and text; other
    columns are ignored. Returns doc_id, n_words, n_hit (words inside any exact
    phrase of ``size`` words), item_ids (the items of those phrases, sorted as
    strings) and, with ``slop``, near_item_ids: items with a phrase whose
    rarest terms all stand within ``slop`` words of their places.

    A null text has no words, and a document without words has no hits. An item
    with fewer words is one phrase; items with null ids or no words are never
    found; equal items are found together. Rows without doc_id have no hits.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    wanted = cut_lineage(phrases(items.filter("item_id is not null"), size))
    found = (candidates(docs.filter("doc_id is not null"), wanted, slop).join(wanted, "phrase_id")
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "exact", "phrase", "item_ids")).alias("found")))
    split = docs.join(found, "doc_id", "left").select("doc_id", words(F.col("text")).alias("words"), "found")

    def stands(place: Column) -> Column:
        return (place["exact"] & (place["start"] >= 0)
                & (F.slice("words", F.greatest(place["start"], F.lit(0)) + 1, F.size(place["phrase"])) == place["phrase"]))

    found = F.coalesce("found", F.array().cast(split.schema["found"].dataType))
    hits = split.select("doc_id", F.size("words").cast("long").alias("n_words"),
                        F.filter(found, stands).alias("hits"), found.alias("found"))
    spans = F.transform("hits", lambda h: F.struct(h["start"].alias("start"),
                                                   (h["start"] + F.size(h["phrase"])).alias("end")))

    def items_of(places: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.transform(places, lambda h: h["item_ids"]))))

    columns = ["doc_id", "n_words", _covered(spans).alias("n_hit"), items_of("hits").alias("item_ids")]
    return hits.select(*columns, *([items_of("found").alias("near_item_ids")] if slop else []))


def is_contaminated(least_share: float = 0.05) -> Column:
    """Whether hits make up ``least_share`` (in whole thousandths) of a document's words."""
    return (F.col("n_hit") > 0) & (1000 * F.col("n_hit") >= round(1000 * least_share) * F.col("n_words"))
