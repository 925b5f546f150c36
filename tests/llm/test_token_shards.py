"""The training-order permutation and the shard files, read back in full."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tests.conftest import data_dir
from tokenizers import Tokenizer

from wxspark.llm.queries import default_tokenizer, training_order
from wxspark.llm.token_shards import _cutter, permute, read_sequences, write_shards
from wxspark.session import scratch_path
from wxspark.sources.tables import read_table


def test_permutation_is_a_bijection():
    for n in (1, 2, 3, 5, 64, 1000, 70_000):
        slots = permute(np.arange(n), n, key=7)
        assert sorted(slots) == list(range(n))
    assert (permute(np.arange(1000), 1000, 1) != permute(np.arange(1000), 1000, 2)).mean() > 0.9
    slots = permute(np.arange(70_000), 70_000, 3)
    assert abs(np.corrcoef(slots, np.arange(70_000))[0, 1]) < 0.02


@pytest.mark.parametrize("item_bytes", [2, 4])
def test_shards_hold_every_token_once(spark, tmp_path, item_bytes):
    lists = [None, [], [50_000] * 500, list(range(20_000))] + [[i, 300, 65_534] * (i % 40) for i in range(300)]
    spark.createDataFrame([(i, t, 1) for i, t in enumerate(lists)], "doc_id long, ids array<int>, slot int").repartition(5).write.parquet(str(tmp_path / "docs"))
    docs, folder = spark.read.parquet(str(tmp_path / "docs")), scratch_path(spark, "shards")
    pieces = write_shards(docs, folder, 65_535, key=5, sequence_tokens=64, shard_sequences=50, item_bytes=item_bytes).collect()
    n_sequences = 1 + max(r.slot for r in pieces)
    sequences = [x.tolist() for x in read_sequences(folder, 0, n_sequences, 64, 50, item_bytes)]
    assert all(len(x) == 64 for x in sequences)
    found = {}
    for r in sorted(pieces, key=lambda r: r.doc_token):
        assert r.shard == r.slot // 50 and r.shard_offset == (r.slot % 50 * 64 + r.position) * item_bytes
        found[r.doc_id] = found.get(r.doc_id, []) + sequences[r.slot][r.position : r.position + r.n_tokens]
    assert found == {i: [*(t or []), 65_535] for i, t in enumerate(lists)}
    assert next(read_sequences(folder, 77, 1, 64, 50, item_bytes)).tolist() == sequences[77]


def test_short_documents_travel_compressed_together(spark, tmp_path):
    lists = [[(i * j) % 60 + 300 for j in range(50)] for i in range(4000)]
    spark.createDataFrame(list(enumerate(lists)), "doc_id long, ids array<int>").coalesce(1).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    n = 4000 * 51
    shared = spark.sparkContext.broadcast(({0: (0, n)}, -(-n // 2048), 2048, 0, 65_535, 2))
    parts = docs.mapInArrow(_cutter(shared), "slot long, position long, tokens binary, doc_id array<long>, doc_token array<long>, n_tokens array<long>")
    found = parts.agg(F.count("*").alias("n"), F.sum(F.octet_length("tokens")).alias("size"), F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("tokens")).first()
    assert found.n <= -(-n // 2048) + 4 and found.tokens == n
    assert found.size < n  # half of what the ids take in shards


def test_bytes_and_lists_of_ids_give_the_same_shards(spark, tmp_path):
    lists = [None, [], [50_000] * 500, *([i, 300, 65_534] * (i % 40) for i in range(300))]
    stored = [None if x is None else b"".join(i.to_bytes(2, "little") for i in x) for x in lists]
    found = []
    for name, values, kind in (("lists", lists, "array<int>"), ("bytes", stored, "binary")):
        spark.createDataFrame(list(enumerate(values)), f"doc_id long, ids {kind}").coalesce(1).write.parquet(str(tmp_path / name))
        folder = scratch_path(spark, "shards")
        pieces = write_shards(spark.read.parquet(str(tmp_path / name)), folder, 65_535, sequence_tokens=64, shard_sequences=50, item_bytes=2).collect()
        found.append((pieces, [x.tolist() for x in read_sequences(folder, 0, 100, 64, 50, 2)]))
    assert found[0] == found[1]


def test_ids_that_do_not_fit_are_refused(spark, tmp_path):
    for i, ids in enumerate(([1, 65_536], [1, None], [-1])):
        spark.createDataFrame([(1, ids)], "doc_id long, ids array<int>").write.parquet(str(tmp_path / str(i)))
        with pytest.raises(PythonException, match="fit into 2 bytes"):
            write_shards(spark.read.parquet(str(tmp_path / str(i))), scratch_path(spark, "shards"), 0, item_bytes=2).collect()


def test_documents_are_stored_as_tokenizer_ids(spark):
    folder = data_dir("sf0.001")
    n_tokens = {r.doc_id: r.n for r in training_order(spark, folder).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()}
    whole = Tokenizer.from_file(default_tokenizer())
    docs = read_table(spark, folder, "documents").select("doc_id", "text").collect()
    assert n_tokens == {r.doc_id: len(whole.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs}


def test_empty_table(spark):
    assert write_shards(spark.createDataFrame([], "doc_id long, ids array<int>"), scratch_path(spark, "shards"), 0).count() == 0
