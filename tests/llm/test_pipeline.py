"""The whole pipeline on a small made-up corpus with one case for every stage."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from wxspark.llm.queries import default_tokenizer


def invented_corpus():
    """Documents by id, labels, a benchmark item, and the texts that should be left, by id."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    docs, labels, left = {}, [], {}
    for i in range(300):
        docs[i] = left[i] = prose(40)
        labels.append((i, 0))
    for i in range(300, 400):
        docs[i] = prose(20) + " vileterm nastyterm " + prose(20)
        labels.append((i, 1))
    item = prose(20)
    docs[400] = prose(30) + " " + item
    copy = prose(100)
    for i in range(401, 405):
        docs[i] = copy + f" end{i}"
    left[401] = docs[401]
    for i in range(405, 417):
        left[i] = prose(30)
        docs[i] = f"{left[i]}\n  Subscribe to our letter "
    docs[417], docs[418] = None, ""
    return docs, labels, item, left


def test_every_stage_takes_its_own_documents(spark, tmp_path):
    docs, labels, item, left = invented_corpus()
    rows = [(i, text, "web", "en", len(text or "")) for i, text in docs.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    ids = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = {i: tokenizer.encode(text, add_special_tokens=False).ids for i, text in left.items()}
    assert {i: x for i, x in ids.items() if i not in (417, 418)} == want
    assert ids[417] == ids[418] == []
