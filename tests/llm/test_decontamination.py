"""Benchmark hits against a word-by-word search on small invented texts."""

import random
import re

from wxspark.llm.decontamination import drop_contaminated, find_contamination, remove_spans


def words_of(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def search(text, items):
    words, hit, ids = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                if item_id is not None:
                    ids.add(str(item_id))
    return len(words), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(words)


def invented_tables():
    """Made-up words; some documents quote items whole, in part, or across odd punctuation."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdé9") for _ in range(3))
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([30, 13, 14, 12, 3, 1, 40])]
    items += [(7, None), (8, "?!"), (2, items[0][1]), (None, " ".join(word() for _ in range(20)))]
    texts = [None, "", "...", items[1][1].upper(), "a" * 10_000]
    for n in range(80):
        text = [word() for _ in range(rng.choice([5, 40, 900]))]
        quoted = words_of(rng.choice(items)[1] or "")
        text[n % 7 : n % 7] = quoted[rng.randrange(3) :]
        texts.append(rng.choice([" ", ", ", "\n--"]).join(text))
    return list(enumerate(texts)), items


def test_hits_match_search(spark):
    texts, items = invented_tables()
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, n_hit int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block_chars in (2_000_000, 50):
        got = {
            r.doc_id: (r.n_words, r.n_hit, list(r.hit_items), r.contaminated)
            for r in find_contamination(docs, bench, block_chars).collect()
        }
        assert got == {i: search(t, items) for i, t in texts}
    left = drop_contaminated(docs, bench)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, t in texts if not search(t, items)[3]}


def test_each_row_is_judged_by_its_own_text(spark):
    """Made-up rows whose ids are missing or repeated."""
    bench = spark.createDataFrame([(1, "alpha beta gamma"), (2, "delta epsilon")], "item_id long, text string")
    rows = [(None, "alpha beta gamma", "a"), (None, "clean", "b"), (5, "Delta, epsilon!", "c"), (5, "clean", "d"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, document string")
    for block_chars in (2_000_000, 1):
        left = drop_contaminated(docs, bench, block_chars)
        assert left.columns == docs.columns
        assert {tuple(r) for r in left.collect()} == {rows[1], rows[3], rows[4]}


def test_removed_spans_leave_no_hit(spark):
    texts, items = invented_tables()
    items = [x for x in items if len(words_of(x[1])) >= 13]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for r in remove_spans(docs, bench).collect():
        text = dict(texts)[r.doc_id]
        n_words, n_hit, *_ = search(text, items)
        assert len(words_of(r.text)) == n_words - n_hit
        assert n_hit or r.text == text


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_contamination(docs, none).collect()] == [0]
    assert find_contamination(docs.limit(0), none).count() == 0
