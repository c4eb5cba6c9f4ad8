"""Archives, vector search and URL rules on small made-up rows, and every job on real tables."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from settlewise.llm import jobs, url_rules, vector_search, warc


def test_archives_round_trip(spark, scratch):
    pages = spark.createDataFrame(
        [(1, "http://a/x", "same", 0), (5, "http://b/", "same", 0), (3, None, "same", 0), (4, "http://c\r\n/", None, 0),
         (6, "http://d/", "é\r\n\r\nWARC/1.1\r\n", 0), (6, "http://d/", "é\r\n\r\nWARC/1.1\r\n", 0), (None, "http://e/", "same", 0)],
        "page_id long, url string, html string, type int")
    warc.write_archives(pages, scratch)
    captures = warc.assemble_captures(warc.read_records(spark, scratch)).collect()
    ids = {c.record_id: c.metadata.page_id for c in captures}
    found = {c.metadata.page_id: (c.response.type, None if c.response.payload is None else bytes(c.response.payload).decode(),
                                  ids.get(c.response.refers_to)) for c in captures}
    assert len(captures) == 6 and all(c.request.url == c.response.url for c in captures)
    assert found == {1: ("revisit", None, 5), 5: ("response", "same", None), 3: ("revisit", None, 5),
                     4: ("response", "", None), 6: ("response", "é\r\n\r\nWARC/1.1\r\n", None), None: ("response", "same", None)}
    digest = base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    assert {c.response.digest for c in captures if c.metadata.page_id in (1, 3, 5)} == {digest}


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((600, 16))
    vectors[100:200] = vectors[7]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    scores = (vectors[:, None] * vectors[None]).sum(axis=2)
    hits = 0
    for q in range(0, 600, 20):
        best = [i for i in np.lexsort((np.arange(600), -scores[q])).tolist() if i != q][:10]
        hits += len(set(best) & set(got[q]))
    assert len(got) == 30 and hits >= 0.9 * 300
    few = vector_search.nearest_neighbours(table.filter("vec_id < 3"), F.col("vec_id") == 0)
    assert sorted(r.vec_id for r in few.collect()) == [1, 2]


def test_listed_rules_and_url_parts(spark):
    rules = [("com", "/", "allow"), ("shop.com", "/en/", "block"), ("www.shop.com", "/en/", "allow")]
    urls = {"HTTP://WWW.Shop.com/en/A?x=/": ("www.shop.com", "/en/A", "www.shop.com/en/", "allow"),
            "http://m.shop.com/en/": ("m.shop.com", "/en/", "shop.com/en/", "block"),
            "http://myshop.com/en/": ("myshop.com", "/en/", "com/", "allow"), "http://shop.com": ("shop.com", "", None, "allow"),
            "shop.com/en/": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))


def test_mined_rules_extend_the_list(spark):
    rules = [("com", "/", "allow"), ("net", "/", "block")]
    urls = [f"http://{'casino' if i % 2 else 'news'}.x{i}.{'net' if i % 2 else 'com'}/{i}" for i in range(60)]
    pages = spark.createDataFrame([*enumerate([*urls, "http://casino.y.org/p", "http://news.y.org/p"])], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, rules).filter("rule is null").collect()}
    assert got == {60: "block", 61: "allow"}


def test_rules_are_mined_where_most_urls_are_blocked(spark):
    rules = [("com", "/", "allow"), ("net", "/", "block")]
    urls = [f"http://news.x{i}.com/all/" if i % 10 == 0 else f"http://{'casino' if i % 2 else 'news'}.x{i}.net/all/"
            for i in range(400)]
    pages = spark.createDataFrame([*enumerate([*urls, "http://casino.y.org/all/", "http://news.y.org/all/"])],
                                  "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, rules).filter("rule is null").collect()}
    assert got == {400: "block", 401: "allow"}


def test_many_keys_that_occur_together_are_mined_as_one(spark):
    rules = [("com", "/", "allow"), ("net", "/", "block")]
    keys = "&".join(f"key{i}=1" for i in range(30))
    urls = [f"http://x{i}.{'net' if i % 2 else 'com'}/p{i}" + (f"?{keys}" if i % 2 else "") for i in range(200)]
    undecided = {f"http://y.org/p?{keys}": "block", "http://y.org/p?key7=2": "block", "http://y.org/p?other=1": "allow"}
    pages = spark.createDataFrame([*enumerate([*urls, *undecided])], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, rules).filter("rule is null").collect()}
    assert got == dict(enumerate(undecided.values(), 200))


def test_jobs_keep_every_row(spark, small_root):
    documents = spark.read.parquet(f"{small_root}/documents.parquet").count()
    for job in (jobs.benchmark_contamination, jobs.token_round_trip, jobs.line_token_counts, jobs.repeated_passages,
                jobs.token_file_corpus, jobs.near_duplicate_groups, jobs.toxicity_scores):
        assert job(spark, small_root).select("doc_id").distinct().count() == documents
    pages = spark.read.parquet(f"{small_root}/pages.parquet").count()
    for job in (jobs.page_archive, jobs.url_verdicts):
        assert job(spark, small_root).select("page_id").distinct().count() == pages
    assert jobs.nearest_vectors(spark, small_root).groupBy("query_id").count().filter("count <> 20").count() == 0
