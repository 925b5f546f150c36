"""SimHash groups against an all-pairs computation on small invented texts."""

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from wxspark.llm import simhash
from wxspark.llm.simhash import simhash_groups


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def all_pairs(rows):
    """Fingerprint and smallest reachable id of every row, comparing every two."""
    codes = {i: plain_fingerprint(t) for i, t in rows}
    smallest = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if smallest[b] < smallest[a] and (codes[a] ^ codes[b]).bit_count() <= 4:
                    smallest[a], changed = smallest[b], True
    return {i: (f"{codes[i]:016x}", smallest[i]) for i in codes}


def invented_documents():
    """Made-up word salad: chains of small edits, exact copies, short, blank and very long texts."""
    rng = random.Random(3)
    words = [f"W{i}" for i in range(3000)]
    texts = []
    for _ in range(30):
        base = [rng.choice(words) for _ in range(rng.choice([40, 300, 900]))]
        for _ in range(rng.randrange(1, 10)):
            texts.append(" ".join(base))
            base = list(base)
            base[rng.randrange(len(base))] = rng.choice(words)
    texts += [None, "", " \t\n", "One two", "one  TWO", "É é", "é é", "a", "A", "x " * 20, "x " * 3000]
    texts += [" ".join(rng.choice(words) for _ in range(60_000))] * 2
    rng.shuffle(texts)
    return [(5 * i, t) for i, t in enumerate(texts)]


def found(docs):
    return {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()}


def test_groups_match_all_pairs(spark):
    rows = invented_documents()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, code string")
    assert found(docs) == all_pairs(rows)


def test_groups_do_not_depend_on_the_index_size(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 20)
    monkeypatch.setattr(simhash, "FANOUT", 3)
    rows = invented_documents()
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == all_pairs(rows)


def test_links_within_a_block_connect_what_all_pairs_connect():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 40)
    codes = np.unique(np.concatenate([base ^ (1 << rng.integers(0, 60, 40)) ^ (1 << rng.integers(0, 60, 40)) for _ in range(9)]))
    rows = [(int(c), int(c)) for c in codes]
    left, right = simhash.near_links(codes, codes)
    assert len(left) < len(codes)
    group = {int(c): int(c) for c in codes}

    def root(c):
        while group[c] != c:
            c = group[c]
        return c

    for a, b in zip(left.tolist(), right.tolist()):
        assert (a ^ b).bit_count() <= 4
        low, high = sorted((root(a), root(b)))
        group[high] = low
    for a, _ in rows:
        for b, _ in rows:
            assert (a ^ b).bit_count() > 4 or root(a) == root(b)


def test_missing_ids_and_repeated_rows(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (4, text), (9, None)], "doc_id int, text string")
    got = sorted((str(r.doc_id), r.component_id) for r in simhash_groups(docs).collect())
    assert got == [("3", 3), ("3", 3), ("4", 3), ("9", 9), ("None", 3)]


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
