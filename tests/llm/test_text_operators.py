"""Operators on texts against brute force over small made-up rows."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from settlewise.llm import contamination, near_duplicates, substring_dedup, token_counts, token_files, tokenizing, toxicity
from settlewise.llm.components import connected_components

WORD = re.compile(r"[^ \t-\r]+")


def made_up_texts():
    """Random words, copies, near copies, shared passages, and odd texts."""
    rnd = random.Random(5)
    words = [f"w{i}é" if i % 7 else f"W{i}," for i in range(400)]
    base = [rnd.choices(words, k=rnd.randint(0, 120)) for _ in range(25)]
    texts = [" ".join(b) for b in base] + [" ".join(b) for b in base[:5]]
    for b in base[:12]:
        near = list(b)
        for _ in range(rnd.randint(1, 4)):
            if near:
                near[rnd.randrange(len(near))] = rnd.choice(words)
        texts.append("\n\t ".join(near))
        texts.append(" ".join(rnd.choices(words, k=20) + b[10:75] + rnd.choices(words, k=20)))
    return [*enumerate([None, "", "  \n", "one", "one two", "One  two", "a " * 300, *texts])]


def test_repeated_passages_match_brute_force(documents):
    rows, window = made_up_texts(), 8
    first = {}
    for i, text in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k:k + window]), i)
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(documents(rows), window).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] < i:
                gone.update(range(k, k + window))
        kept = [w for k, w in enumerate(words) if k not in gone]
        assert (got[i].n_words, got[i].n_removed, WORD.findall(got[i].text)) == (len(words), len(gone), kept)
        assert {k for a, b in got[i].removed for k in range(a, b + 1)} == gone
        if not gone:
            assert got[i].text == (text or "")


def test_passage_stage_keeps_null_and_repeated_ids(spark, small_root):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, "en", passage, 5), (2, "de", f"{passage} end", 5), (2, "fr", "other", 5), (None, "es", passage, 5), (3, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, n_chars long")
    got = corpus_pipeline.repeated_passages(spark, docs, small_root)
    assert got.columns == docs.columns
    assert {tuple(r) for r in got.collect()} == {(1, "en", passage, len(passage)), (2, "de", "end", 3), (2, "fr", "other", 5),
                                                 (None, "es", passage, len(passage)), (3, None, "", 0)}
    assert got.count() == 5


def test_near_duplicates_match_brute_force(documents):
    rows = made_up_texts()
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(documents(rows)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_long_words_of_two_letters_stay_apart(documents):
    # The Thue-Morse order of two letters and its complement, which polynomial hashes modulo 2 ** 64 confuse.
    order = "".join("ab"[bin(i).count("1") % 2] for i in range(4096))
    words = [order[:length] for length in range(1024, 4096, 512)]
    other = [word.translate(str.maketrans("ab", "ba")) for word in words]
    rows = documents([(1, " ".join(words)), (2, " ".join(other)), (3, " ".join(words))])
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(rows).collect()} == {1: 1, 2: 2, 3: 1}
    assert {r.doc_id: r.n_removed for r in substring_dedup.remove_repeated_passages(rows, 5).collect()} == {1: 0, 2: 0, 3: 6}


def test_large_groups_are_compared_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    common = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*common, f"end{i}"])) for i in range(15)]
    assert {r.component_id for r in near_duplicates.near_duplicates(documents(rows)).collect()} == {0}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(50, i) for i in range(40, 50)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = {i: 10 for i in range(10, 31)} | {i: 40 for i in range(40, 51)} | {7: 7}
    assert {r.id: r.component for r in found.collect()} == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_tables(spark, documents, tokenizers):
    empty = documents([(1, "x")]).filter("false")
    items = spark.createDataFrame([], "item_id long, text string")
    assert substring_dedup.remove_repeated_passages(empty).count() == 0
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert contamination.find_contamination(empty, items).count() == 0
    assert tokenizing.encode_documents(empty, f"{tokenizers}/byte_bpe_50k.tiktoken").count() == 0


def test_contamination_exact_and_near(spark, documents):
    item = "Alpha beta gamma delta epsilon zeta"
    items = spark.createDataFrame([(2, item), (10, item), (3, "short one"), (4, None), (5, "..."), (None, "noise")],
                                  "item_id long, text string")
    rows = [(1, "x ALPHA, beta gamma-delta epsilon zeta y"), (2, "alpha beta gamma"), (3, None), (4, "a short one short one"),
            (5, "alpha beta gamma new delta epsilon zeta"), (6, "noise")]
    found = {r.doc_id: r for r in contamination.find_contamination(documents(rows), items, size=4, slop=2).collect()}
    assert {i: (r.n_words, r.n_hit, r.item_ids) for i, r in found.items()} == {
        1: (8, 6, ["10", "2"]), 2: (3, 0, []), 3: (0, 0, []), 4: (5, 4, ["3"]), 5: (7, 0, []), 6: (1, 0, [])}
    assert found[5].near_item_ids == ["10", "2"]


def odd_texts():
    """Made-up texts of pieces that are hard to split."""
    rnd = random.Random(2)
    parts = ["a", "the", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "!", "...", "'s", "é", "中文", "12",
             "<|endoftext|>", "́", "ing", "\r\n"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 25))) for _ in range(300)]
    return [*enumerate([*texts, "ab" * 3000, " " * 500, "", None])]


def test_token_ids_equal_the_libraries(documents, tokenizers, scratch):
    import tiktoken
    from tokenizers import Tokenizer

    rank_file, library_file = f"{tokenizers}/byte_bpe_50k.tiktoken", f"{tokenizers}/byte_bpe_50k.json"
    ranks = tokenizing.BytePairEncoder(tokenizing.read_file(rank_file)).ranks
    plain = tiktoken.Encoding("test", pat_str=tokenizing.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    library = Tokenizer.from_file(library_file)
    library.encode_special_tokens = True
    rows = odd_texts()
    tokens = tokenizing.encode_documents(documents(rows), rank_file)
    for row in tokenizing.decode_documents(tokens, rank_file).collect():
        text = rows[row.doc_id][1] or ""
        assert row.token_ids == plain.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    together = tokenizing.encode_and_decode(documents(rows), rank_file)
    assert sorted(together.collect()) == sorted(tokenizing.decode_documents(tokens, rank_file).collect())

    shifted = {i - 5: text for i, text in rows}  # some ids are negative
    token_files.write_token_files(documents(shifted.items()), scratch, library_file, end_id=2)
    start = 0
    for row in sorted(token_files.read_token_files(documents(rows).sparkSession, scratch).collect()):
        expected = [*library.encode(shifted[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.token_ids, "<u4").tolist()) == (start, expected)
        start += len(expected)


def test_long_texts_are_cut_between_pieces(monkeypatch, tokenizers):
    encoder = tokenizing.BytePairEncoder(tokenizing.read_file(f"{tokenizers}/byte_bpe_50k.tiktoken"))
    texts = ["".join(t or "" for _, t in odd_texts()), "", *(t or "" for _, t in odd_texts())]
    whole = list(encoder.encode(texts))
    assert len(whole) == len(texts) and whole[1] == b""
    monkeypatch.setattr(tokenizing, "SEGMENT", 50)
    assert list(encoder.encode(texts)) == whole


@pytest.mark.parametrize("rule,expected", [("first", [2, 1, 0]), ("last", [1, 1, 1]), ("most", [1, 2, 0])])
def test_tokens_across_boundaries(rule, expected):
    # Parts of 3, 4 and 1 bytes; tokens of 2, 4 and 2 bytes.
    assert token_counts.attribute(np.array([2, 6, 8]), np.array([3, 7, 8]), rule).tolist() == expected


def test_line_counts_sum_to_the_text(documents, tokenizers):
    lines = token_counts.lines_as_parts(documents(odd_texts()))
    for row in token_counts.count_part_tokens(lines, f"{tokenizers}/byte_bpe_50k.tiktoken").collect():
        assert sum(row.part_tokens) == row.n_tokens


def test_subsequence_kernel_matches_its_definition():
    def slow(s, t):
        triples = [[*itertools.combinations(range(len(x)), 3)] for x in (s, t)]
        return sum(0.7 ** (a[2] - a[0] + b[2] - b[0] + 2) for a in triples[0] for b in triples[1]
                   if all(s[x] == t[y] for x, y in zip(a, b)))

    words, marks = [b"banana", b"bxaxn", b"ab", b""], [b"banana", b"bana"]
    assert np.allclose(toxicity.subsequence_kernel(words, marks), [[slow(w, m) for m in marks] for w in words], rtol=1e-4)


def test_toxicity_tolerates_inserted_characters(spark, documents):
    # Made-up insults in otherwise random texts.
    rnd = random.Random(3)
    clean = [" ".join("".join(rnd.choices("abcdehilnorstu", k=rnd.randint(2, 8))) for _ in range(40)) for _ in range(200)]
    rows = [*enumerate(t if i % 4 else f"{t} blorgface zunkwit" for i, t in enumerate(clean))]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows] + [(9999, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents(rows), labels)
    unseen = [(1, "you b.l.o.r.g.f.a.c.e and zunk-wit"), (2, "a plain sentence"), (3, None), (4, ""), (5, "x" * 5000),
              (6, "b l o r g f a c e"), (7, "he is a z u nk w i t"), (8, "it is a b c d e f g")]
    scores = {r.doc_id: r.toxic for r in toxicity.score_toxicity(documents(unseen), model).collect()}
    assert scores == {1: True, 2: False, 3: False, 4: False, 5: False, 6: True, 7: True, 8: False}
    none = toxicity.fit_toxicity(documents(rows), labels.filter("toxic = 0"))
    assert toxicity.score_toxicity(documents(rows), none).filter("toxic").count() == 0
    assert toxicity.drop_toxic(documents(unseen), model).filter(F.col("doc_id") == 1).count() == 0


def test_words_written_with_spaces_are_joined_within_a_text():
    words, texts = [b"a", b"long", b"b"], [[0, 2, 0], [0, 0], [], [2, 2, 2, 1, 0, 0, 0, 1]]
    which = np.array([w for text in texts for w in text])
    joined, owner = toxicity.spaced_words(words, which, which != 1, np.cumsum([0, *map(len, texts)]))
    assert (joined, owner.tolist()) == ([b"aba", b"bbb", b"aaa"], [0, 3, 3])


def test_insults_of_a_small_language_count(spark, documents):
    # Made-up insults in random texts: one in 88 texts, one in 12, and 20 copies of a text.
    rnd = random.Random(4)
    texts = [" ".join("".join(rnd.choices("abcdehilnorstu", k=rnd.randint(2, 8))) for _ in range(40)) for _ in range(400)]
    texts = [f"{t} blorgface" if i < 88 else f"{t} zunkwit" if i < 100 else t for i, t in enumerate(texts)]
    rows = [*enumerate(texts + texts[:1] * 20)]
    labels = spark.createDataFrame([(i, int(i < 100 or i >= 400)) for i, _ in rows], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents(rows), labels)
    assert set(model.landmarks) == {b"blorgface", b"zunkwit"}
    unseen = documents([(1, "such a zunkwit"), (2, "a plain sentence")])
    assert [r.doc_id for r in toxicity.score_toxicity(unseen, model).filter("toxic").collect()] == [1]


def test_near_duplicates_hash_few_texts_at_once():
    """Hashing takes many times the texts' size, of which a Python worker keeps a part."""
    long = [" ".join(f"{i}w{n}" for n in range(100_000)) for i in range(4)]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3, 4], "text": long})
    assert [b.num_rows for b in near_duplicates._signatures(5)(iter([batch]))] == [1, 1, 1, 1]
