"""The Merkle manifest against one built row by row with hashlib."""

from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from wxspark.llm.manifest import manifest, row_digest
from wxspark.llm.sha_states import START, absorb_digests, finish


def digest_of(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest_of("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest_of(levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, i):
    out = []
    for level in levels[:-1]:
        start = i // 8 * 8
        out += [x for j, x in enumerate(level[start : start + 8], start) if j != i]
        i //= 8
    return out


def by_hand(rows):
    """``doc_id`` to leaf, subroot, root and proof digest."""
    groups = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        groups.setdefault(r[1], []).append(r)
    trees = [tree([leaf(*r) for r in members]) for members in groups.values()]
    top = tree([t[-1][0] for t in trees])
    return {
        r[0]: (t[0][i], t[-1][0], top[-1][0], digest_of(siblings(t, i) + siblings(top, k)))
        for k, (t, members) in enumerate(zip(trees, groups.values()))
        for i, r in enumerate(members)
    }


def test_states_hash_like_hashlib():
    digests = np.frombuffer(b"".join(sha256(bytes([i])).digest() for i in range(6)), np.uint8).reshape(2, 3, 32)
    states = np.tile(START, (2, 1))
    for k in range(3):
        states = absorb_digests(states, digests[:, k])
    got = [row.tobytes().hex() for row in finish(states, np.array([3, 3]))]
    assert got == [digest_of(d.tobytes().hex() for d in run) for run in digests]


def invented_rows():
    """Made-up texts: groups of 1 to 600 rows, one without a name, null, empty and long texts."""
    sizes = {None: 9, "": 1, "de": 8, "en": 600, "Zz": 65, "é": 2}
    names = [name for name, n in sizes.items() for _ in range(n)]
    texts = [None, "", "ABC é", "x" * 100_000]
    return [((i * 37) % 1009, name, texts[i % 7] if i % 7 < 4 else f"Text {i}") for i, name in enumerate(names)]


def test_matches_a_manifest_built_by_hand(spark):
    rows = invented_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, root string")
    changed = F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    got = manifest(docs, ["doc_id", "lang", "text"], found=row_digest("doc_id", "lang", changed)).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == by_hand(rows)
    texts = {r[0]: r[2] for r in rows}
    for r in got:
        assert r.verified == (r.doc_id % 5 != 0 or texts[r.doc_id] is None)
        assert r.verified == (r.folded_root == r.root)
    one = next(r for r in got if not r.verified)
    after = [(i, name, text + "!" if i == one.doc_id else text) for i, name, text in rows]
    assert one.folded_root == by_hand(after)[one.doc_id][2]


def test_one_row_is_its_own_root(spark):
    (row,) = manifest(spark.createDataFrame([(4, None)], "doc_id int, lang string"), ["doc_id"]).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf(4)
    assert row.verified and row.proof_sha256 == digest_of([])


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "en", "a"), (1, "en", "b"), (1, "en", "b"), (1, "en", "a")], "doc_id int, lang string, text string")
    got = manifest(docs, ["doc_id", "text"]).collect()
    assert len(got) == 4 and all(r.verified for r in got)
    leaves = [leaf(None, "a"), *sorted([leaf(1, "b"), leaf(1, "b"), leaf(1, "a")])]
    assert {r.root for r in got} == {digest_of(leaves)}


def test_empty_table(spark):
    assert manifest(spark.createDataFrame([], "doc_id long, lang string"), ["doc_id"]).count() == 0
