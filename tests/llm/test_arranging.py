"""Fill-in-the-middle texts, packed sequences and clusters against plain Python versions."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from settlewise.llm import clustering, fill_in_middle, packing, tokenizing


def odd_texts():
    """Made-up texts: code points of all lengths, marks, shared passages and a long run of one letter."""
    rnd = random.Random(8)
    shared = "".join(rnd.choices("abc déf 中文😀\n", k=6000))
    texts = ["".join(rnd.choices("ab é中😀", k=rnd.randint(1, 60))) for _ in range(150)]
    texts += [shared[:k] + str(k) + shared for k in range(0, 3000, 500)]
    return [*enumerate([None, "", "x", "a<M>b", "<S>", "<P", "S>", *texts, "a" * 50_000])]


def test_middles_match_the_definition(documents):
    rows = odd_texts()
    repeated = [*rows, (9, "the same id again"), (None, "no id")]
    cut = fill_in_middle.fill_in_middle(documents(repeated))
    found = cut.withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
    expected, forms = [], set()
    for doc_id, text in repeated:
        text = text or ""
        digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(digest[at:at + 8], 16) for at in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            expected.append((doc_id, len(text), "plain", None, None, text, text))
        elif h[3] % 100 < 20:
            expected.append((doc_id, len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}", text))
        else:
            expected.append((doc_id, len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}", text))
        forms.add(expected[-1][2])
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert forms == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(documents(rows).filter("false")).count() == 0


def test_shared_passages_give_shared_chunks():
    passage = bytes(random.Random(1).randbytes(40_000))
    sets = []
    for text in (passage, b"another beginning" + passage):
        ends = fill_in_middle.chunk_ends(fill_in_middle.possible_ends(np.frombuffer(text, np.uint8)), 0, len(text))
        assert ends == sorted(set(ends)) and ends[-1] == len(text)
        sets.append({text[a:b] for a, b in zip([0, *ends], ends)})
    assert len(sets[0] & sets[1]) >= len(sets[0]) - 3 > 5


@pytest.mark.parametrize("capacity", [2048, 100])
def test_packing_loses_nothing_and_leaves_few_gaps(capacity):
    rnd = random.Random(capacity)
    lengths = [int(rnd.lognormvariate(5, 1.2)) + 1 for _ in range(3000)] + [1, 1, capacity, capacity + 1, 9 * capacity]
    packer, sequences = packing.HarmonicPacker(capacity), []
    for doc_id, length in enumerate(lengths):
        ids = np.arange(length, dtype="<u4").tobytes()
        sequences += packer.add(packing.Piece(doc_id, length, 0, ids))
    sequences += packer.finish()
    pieces = {}
    for sequence in sequences:
        assert 0 < sum(piece.tokens for piece in sequence) <= capacity
        for piece in sequence:
            pieces.setdefault(piece.doc_id, []).append((piece.start, piece.ids))
    for doc_id, length in enumerate(lengths):
        parts = sorted(pieces[doc_id])
        assert [start for start, _ in parts] == [sum(len(ids) for _, ids in parts[:i]) // 4 for i in range(len(parts))]
        assert b"".join(ids for _, ids in parts) == np.arange(length, dtype="<u4").tobytes()
    totals = [sum(piece.tokens for piece in sequence) for sequence in sequences]
    padding = sum(capacity - total for total in totals if total & (total - 1))
    assert padding <= 0.005 * sum(lengths)
    assert sum(map(len, sequences)) < 3 * len(lengths) + sum(lengths) / capacity


def test_classes_take_a_fixed_number_of_pieces():
    packer = packing.HarmonicPacker(2048)
    full = [s for i in range(12) for s in packer.add(packing.Piece(i, 682, 0, bytes(4 * 682)))]
    assert [[p.doc_id for p in s] for s in full] == [[0, 1, 2], [3, 4, 5], [6, 7, 8], [9, 10, 11]]


def test_packed_documents_hold_the_tokens(documents, tokenizers):
    rows = odd_texts() + [(None, "no id"), (3, "the same id again")]
    file = f"{tokenizers}/byte_bpe_50k.json"
    found = packing.pack_documents(documents(rows).repartition(3), file, end_id=1).collect()
    encoder = tokenizing.LibraryEncoder(tokenizing.read_file(file))
    encoder.kept = 1000  # so that known pieces are dropped and found again
    expected = sorted(ids + b"\1\0\0\0" for ids in encoder.encode(text or "" for _, text in rows))
    single = {row.doc_id for row in found} - {3, None}
    texts = {i: b"".join(bytes(r.token_ids) for r in sorted((r for r in found if r.doc_id == i), key=lambda r: r.start))
             for i in single}
    assert all(ids in expected for ids in texts.values()) and len(texts) == len(rows) - 3
    assert sum(len(r.token_ids) for r in found) == sum(map(len, expected))
    sequences = {}
    for row in found:
        sequences.setdefault(row.sequence_id, []).append((row.offset, len(row.token_ids) // 4))
    for pieces in sequences.values():
        end = 0
        for offset, tokens in sorted(pieces):
            assert offset == end
            end += tokens
        assert end <= 2048
    assert packing.pack_documents(documents(rows).filter("false"), file, end_id=1).count() == 0


def plain_clusters(rows, clusters, rounds, size):
    """The same rule without stored products."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        nearest = [n for _, n in assign()]
        for n in set(nearest):
            mine = [v for (_, v), m in zip(kept, nearest) if m == n]
            centroids[n] = [sum(column) // len(mine) for column in zip(*mine)]
    return sorted((i, n, d) for (i, _), (d, n) in zip(kept, assign())), centroids


def test_clusters_match_a_plain_version(spark):
    rnd = random.Random(6)
    rows = [(i, [rnd.gauss(i % 5, 0.8) for _ in range(4)]) for i in range(300)]
    rows += [(400, rows[0][1]), (401, rows[0][1]), (402, None), (403, []), (404, [1.0, None, 0.0, 0.0]), (405, [0.0] * 4),
             (406, [float("nan")] * 4), (407, [float("inf"), 0.0, 0.0, 0.0]), (408, [1.0] * 5), (409, [-0.001] * 4), rows[3]]
    table = spark.createDataFrame([(i, v, 7, [1]) for i, v in rows],
                                  "vec_id long, embedding array<double>, cluster int, products array<int>").repartition(4)
    for clusters, rounds in ((7, 4), (1, 0), (1000, 1)):
        assigned, centroids = clustering.cluster_vectors(table, clusters, rounds, size=4)
        expected, moved = plain_clusters(rows, clusters, rounds, 4)
        assert centroids == moved
        assert sorted(map(tuple, assigned.collect())) == expected
    assigned, centroids = clustering.cluster_vectors(table.filter("false"), size=4)
    assert (assigned.count(), centroids) == (0, [])
