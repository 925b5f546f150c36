"""Perplexities against a dictionary-based model, and how they rank good and bad text."""

import math
import random
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F
from tests.conftest import data_dir
from tokenizers import Tokenizer

from wxspark.llm import id_filter, language_model
from wxspark.llm.language_model import discounts, score
from wxspark.llm.queries import default_tokenizer, held_out, text_quality
from wxspark.session import shared_dir
from wxspark.sources.tables import read_table

TOKENIZER = Tokenizer.from_file(default_tokenizer())


def model(texts, cuts):
    """Interpolated Kneser-Ney over tokens, by the textbook; ``cuts`` are the discounts by order."""
    raw = Counter(g for t in texts for g in grams(t))
    orders = [raw]
    for size in (2, 1):
        orders.insert(0, Counter(g[-size:] for g in orders[0]))

    def p(gram):
        if not gram:
            return 1 / TOKENIZER.get_vocab_size()
        seen = orders[len(gram) - 1]
        followers = [n for g, n in seen.items() if g[:-1] == gram[:-1]]
        if not followers:
            return p(gram[1:])
        cut = lambda n: cuts[len(gram) - 1][min(n, 3) - 1] if n else 0
        return (seen[gram] - cut(seen[gram]) + sum(map(cut, followers)) * p(gram[1:])) / sum(followers)

    return p, orders


def grams(text):
    padded = (None, None, *TOKENIZER.encode(text, add_special_tokens=False).ids)
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def test_perplexity_matches_the_textbook(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(id_filter, "PLACES", 1 << 18)
    texts = ["the cat sat on the mat", "the dog ate the cat", "é à é", "the", "zzz qqq", None, "", "the cat " * 30]
    rows = [(i, t, None if i == 3 else "en", 1.0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, perplexity double").write.parquet(str(tmp_path / "d"))
    docs = spark.read.parquet(str(tmp_path / "d"))
    trusted = spark.createDataFrame([(0,), (1,), (2,), (2,)], "doc_id long")
    got = {r.doc_id: r for r in score(docs, trusted, default_tokenizer()).collect()}
    _, orders = model(texts[:3], None)
    cuts = [discounts(spark.createDataFrame([(n,) for n in seen.values()], "n long")) for seen in orders]
    p, _ = model(texts[:3], cuts)
    for i, text in enumerate(texts):
        if text:
            mean = sum(math.log(p(g)) for g in grams(text)) / len(text.encode())
            assert math.isclose(got[i].perplexity, math.exp(-mean), rel_tol=1e-9)
        else:
            assert got[i].perplexity is None and not got[i].kept
    assert got[0].kept and not got[4].kept


def test_poor_documents_score_worse(spark):
    folder = data_dir("sf0.1")
    labels = read_table(spark, folder, "labels").filter("quality is not null")
    rows = text_quality(spark, folder).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {r.quality: r.kept for r in rows}
    assert kept[1] >= 0.97 and kept[0] <= 0.6


def test_words_in_senseless_order_do_not_pass(spark):
    folder = data_dir("sf0.1")
    good = read_table(spark, folder, "labels").filter("quality = 1")
    docs = read_table(spark, folder, "documents").join(good, "doc_id", "left_semi").select("doc_id", "text", "lang")
    # Made up for the test: held-out documents with their words shuffled.
    mixed = docs.filter(held_out()).select(-F.col("doc_id") - 1, F.array_join(F.shuffle(F.split("text", r"\s+"), 5), " "), "lang")
    rows = score(docs.union(mixed), good.filter(~held_out()), default_tokenizer(), good.filter(held_out()))
    kept = dict(rows.groupBy(F.col("doc_id") < 0).agg(F.avg(F.col("kept").cast("int"))).collect())
    assert kept[False] >= 0.97 and kept[True] <= 0.5


def test_without_documents_or_trust(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long")
    assert [r.kept for r in score(docs, none, default_tokenizer()).collect()] == [True]
    assert score(docs.limit(0), none, default_tokenizer()).count() == 0


def made_up_texts(spark, folder, n):
    """Texts of random words, made up for the test."""
    rng = random.Random(7)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(2000)]
    rows = [(i, " ".join(rng.choices(words, k=300)), "en") for i in range(n)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(folder)
    return spark.read.parquet(folder), sum(len(text) for _, text, _ in rows)


def test_stored_tables_are_smaller_than_the_texts(spark, tmp_path):
    docs, n_bytes = made_up_texts(spark, str(tmp_path / "d"), 3000)
    stored = lambda: sum(f.stat().st_size for f in Path(shared_dir(spark).removeprefix("file:")).rglob("*") if f.is_file())
    before = stored()
    scored = score(docs, docs.filter("doc_id % 2 = 0"), default_tokenizer())
    assert stored() - before < n_bytes and scored.count() == 3000


def test_shards_do_not_change_perplexities(spark, tmp_path, monkeypatch):
    docs, _ = made_up_texts(spark, str(tmp_path / "d"), 60)
    trusted = docs.filter("doc_id % 3 = 0")
    one = {r.doc_id: r.perplexity for r in score(docs, trusted, default_tokenizer()).collect()}
    monkeypatch.setattr(language_model, "SHARD_BYTES", 20_000)
    many = {r.doc_id: r.perplexity for r in score(docs, trusted, default_tokenizer()).collect()}
    assert one.keys() == many.keys() and all(math.isclose(one[i], many[i], rel_tol=1e-9) for i in one)
