"""Repeated-line removal against a direct count, and its reversal."""

import random

import numpy as np

from wxspark.llm.line_dedup import CuckooFilter, LineIndex


def key(line):
    line = line.strip(" \t\n\x0b\f\r")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line)


def cleaned(texts, corpus, least=10):
    counts = {}
    for text in corpus:
        for k in {key(x) for x in (text or "").split("\n")}:
            counts[k] = counts.get(k, 0) + 1
    out = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or counts.get(key(x), 0) < least]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def invented_texts():
    """Made-up lines; some stand in many texts with other case or blanks around them."""
    rng = random.Random(1)
    common = [f"shared line {i}" for i in range(40)]
    texts = [None, "", "\n\n", " \x0b", "É one", "x" * 100_000]
    for i in range(150):
        lines = [f"own line {i} {n}" for n in range(rng.randrange(5))]
        lines += [rng.choice([str.upper, str.title, str])(f" {rng.choice(common)}\t") for _ in range(rng.randrange(12))]
        rng.shuffle(lines)
        texts.append("\n".join(lines + lines[:1]))
    return texts


def as_frame(spark, texts):
    return spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, n_docs string")


def test_matches_direct_count_with_and_without_filters(spark):
    texts = invented_texts()
    docs = as_frame(spark, texts)
    index = LineIndex.empty(spark).add(docs)
    for broadcast_bytes in (1 << 20, -1):
        out = index.drop_repeated_lines(docs, broadcast_bytes)
        assert out.columns == [*docs.columns, "n_lines", "n_dropped"]
        got = [(r.text, r.n_lines, r.n_dropped) for r in sorted(out.collect(), key=lambda r: r.doc_id)]
        assert got == cleaned(texts, texts)


def test_documents_can_be_given_back(spark):
    texts = invented_texts()
    docs, half = as_frame(spark, texts), as_frame(spark, texts[::2])
    index = LineIndex.empty(spark).add(docs).remove(half)
    out = index.drop_repeated_lines(docs)
    got = [(r.text, r.n_lines, r.n_dropped) for r in sorted(out.collect(), key=lambda r: r.doc_id)]
    assert got == cleaned(texts, texts[1::2])
    assert sorted(map(tuple, index.add(half).counts.collect())) == sorted(
        map(tuple, LineIndex.empty(spark).add(docs).counts.collect())
    )


def test_empty_table_and_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    assert LineIndex.empty(spark).add(none).drop_repeated_lines(none).count() == 0
    docs = spark.createDataFrame([(None, "same\nline")] * 10, "doc_id int, text string")
    assert {r.text for r in LineIndex.empty(spark).add(docs).drop_repeated_lines(docs).collect()} == {""}


def test_cuckoo_filter_holds_what_it_took_in():
    keys = np.random.default_rng(0).integers(0, 2**63, (20_000, 2)).astype(np.uint64)
    held = CuckooFilter.of(keys[:5000])
    assert held.contains(keys[:5000]).all()
    assert held.contains(keys[5000:]).mean() < 0.01
    held.delete(keys[:2500])
    assert held.contains(keys[2500:5000]).all()
    assert held.contains(keys[:2500]).mean() < 0.01
