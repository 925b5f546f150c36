"""Near-duplicate groups against an all-pairs computation on small invented texts."""

import random
import re

from wxspark.llm import near_dedup
from wxspark.llm.near_dedup import drop_near_duplicates, near_duplicate_groups


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs_components(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


def invented_documents():
    """Made-up word salad: edit chains, exact copies, short, blank and very long texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(4000)]
    texts = []
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.choice([12, 60, 200]))]
        for _ in range(rng.randrange(1, 9)):
            texts.append(" ".join(base))
            base = list(base)
            for _ in range(rng.randrange(0, 4)):
                base[rng.randrange(len(base))] = rng.choice(words)
    passage = " ".join(rng.choice(words) for _ in range(50))
    texts += [passage + " " + " ".join(rng.choice(words) for _ in range(30)) for _ in range(60)]
    texts += [None, "", " \t\n", "One two", "one  TWO", "É é", "é é", "a", "A", "x " * 20, "x " * 30]
    texts += [" ".join(rng.choice(words) for _ in range(60_000))] * 2
    rng.shuffle(texts)
    return [(7 * i, t) for i, t in enumerate(texts)]


def test_groups_match_all_pairs(spark):
    rows = invented_documents()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == all_pairs_components(rows)


def test_large_buckets_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LARGE_BUCKET", 2)
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 5)
    rng = random.Random(9)
    base = [f"w{rng.random()}" for _ in range(100)]
    rows = []
    for i in range(150):
        words = list(base)
        for _ in range(rng.choice([1, 2, 3, 4, 5])):
            words[rng.randrange(100)] = f"w{rng.random()}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == all_pairs_components(rows)


def test_one_document_of_each_group_stays(spark):
    rows = invented_documents()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    want = {i for i, (_, root) in all_pairs_components(rows).items() if i == root}
    assert sorted(r.doc_id for r in left.collect()) == sorted(want)


def test_missing_ids_and_repeated_rows_stay(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text), (None, text), (3, text), (3, text), (4, text)], "doc_id int, text string")
    assert sorted(str(r.doc_id) for r in drop_near_duplicates(docs).collect()) == ["3", "3", "None", "None"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).count() == 0
