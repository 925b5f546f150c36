"""Chunked encoding against the tokenizers library on whole texts, and the round trip."""

import random

import pytest
from tests.conftest import data_dir
from tokenizers import Tokenizer

from wxspark.llm import bpe
from wxspark.llm.queries import default_tokenizer
from wxspark.sources.tables import read_table


def invented_texts():
    """Made-up texts with shared passages, odd white space, signs and written-out special tokens."""
    rng = random.Random(4)
    parts = ["the cat", " sat", "  on", "\n\n", "\t", "it's", "we'll", " 123", "4567", "é", "日本語", "🙂🙃", " ", "...", "<|endoftext|>", "<|end", " ", "　x", "'", "Zażółć"]
    texts = [None, "", " ", "\n", "a" * 30_000, "日本" * 20_000, "<|endoftext|>", "x <|endoftext|> y"]
    shared = ["".join(rng.choice(parts) for _ in range(2000)) for _ in range(4)]
    for _ in range(60):
        texts.append("".join(rng.choice([*shared, *parts * 3]) for _ in range(6)))
    return texts


def test_ids_equal_those_of_whole_texts(spark):
    texts = invented_texts()
    texts += [r.text for r in read_table(spark, data_dir("sf0.001"), "documents").select("text").collect()]
    whole = Tokenizer.from_file(default_tokenizer()).encode_batch([t or "" for t in texts], add_special_tokens=False)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = sorted(bpe.decode(bpe.encode(docs, default_tokenizer()), default_tokenizer()).collect())
    assert [r.ids for r in rows] == [x.ids for x in whole]
    assert [r.text for r in rows] == [t or "" for t in texts]
    assert sorted(bpe.encode_and_decode(docs, default_tokenizer()).collect()) == rows


def test_repeated_chunks_are_encoded_once():
    encoder = bpe.ChunkEncoder(*bpe.load_vocabulary(default_tokenizer()))
    rng = random.Random(8)
    passage = " ".join(str(rng.random())[2:8] + rng.choice(["ab", "cd"]) + " some words" for _ in range(3000)).encode()
    calls = []
    plain = encoder.encode_whole
    encoder.encode_whole = lambda raw: calls.append(len(raw)) or plain(raw)
    import numpy as np

    for start in (b"one ", b"quite another "):
        data = np.frombuffer(start + passage, np.uint8)
        list(encoder.encode_group(data, np.array([0, len(data)])))
    assert sum(calls) < 1.3 * len(passage)


def test_other_tokenizers_are_refused(tmp_path):
    path = tmp_path / "other.json"
    path.write_text('{"pre_tokenizer": null, "normalizer": null, "added_tokens": [], "model": {"type": "WordLevel"}}')
    with pytest.raises(ValueError):
        bpe.load_vocabulary(str(path))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert bpe.encode(docs, default_tokenizer()).count() == 0
