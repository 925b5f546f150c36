"""A Merkle manifest of a dataset, whose nodes keep the hash states of their children's slots.

Each row is a leaf, the SHA-256 digest of its columns.  Within a group (a language, say) leaves
stand in the order of their ids.  Runs of ``FANOUT`` digests are hashed together, level by
level, until one is left, the group's subroot; the subroots, in order of their groups, give the
root in the same way.

Every node keeps the hash state before each of its children.  To check a row, its digest as
found now is folded up to the root: at each level hashing resumes from the state kept for its
slot, with that digest and the siblings to the right only.  All siblings together are the
row's proof.

Texts are hashed where they are read, and only digests are shuffled.  Leaves are numbered by
range partitions, so a group may hold nearly all rows.

Defined cases: null and empty columns differ; rows without an id come first in their group, rows
without a group form one of their own, before all others; rows that repeat an id are told apart
by their digests; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from wxspark.llm.sha_states import START, absorb_digests, finish
from wxspark.session import checkpoint_frame

FANOUT = 8

#: One level of the way from a leaf to the root: the node's slot among the digests of its run,
#: the hash state kept for that slot, and the other digests in order.
STEP = np.dtype([("slot", "u1"), ("n", "u1"), ("state", "<u4", 8), ("siblings", "u1", (FANOUT - 1, 32))])


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row: each value after its length in bytes and a colon, ``-`` for null."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _number(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's place in its tree as ``node`` and the tree's number of nodes as ``size``."""
    sorted_nodes = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = checkpoint_frame(sorted_nodes.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33).alias("part")
    parts = placed.groupBy("tree", part).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    parts = parts.select(
        "tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"),
    )
    numbered = placed.withColumn("part", part).join(parts, ["tree", "part"])
    return numbered.withColumn("node", F.col("place") + F.col("shift")).drop("part", "place", "shift")


_PATH_SCHEMA = "tree string, node bigint, path binary, subroot binary"


def _joined(column: pa.Array) -> np.ndarray:
    """The bytes of a binary column end to end, in rows of 32."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def _slots(members: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of members of every run; for every member its run and its slot there."""
    sizes = np.diff(members.offsets.to_numpy())
    first = np.cumsum(sizes) - sizes
    run = np.repeat(np.arange(len(sizes)), sizes)
    return sizes, run, np.arange(len(run)) - first[run]


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add every run's digest, and the hash state before each of its members as ``states``."""
    for batch in batches:
        members = batch.column("members")
        sizes, run, slot = _slots(members)
        digests = _joined(members.flatten().field("digest"))
        kept, current = np.zeros((len(run), 8), "<u4"), np.tile(START, (len(sizes), 1))
        for s in range(FANOUT):
            at = np.flatnonzero(slot == s)
            kept[at] = current[run[at]]
            current[run[at]] = absorb_digests(current[run[at]], digests[at])
        above = finish(current, sizes)
        lone = batch.column("size").to_numpy()[run] == 1
        above[run[lone]] = digests[lone]
        ends = np.cumsum(sizes).tolist()
        states = pa.array([kept[b - n : b].tobytes() for n, b in zip(sizes.tolist(), ends)], pa.binary())
        digest = pa.array([row.tobytes() for row in above], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns, states, digest], [*batch.schema.names, "states", "digest"])


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Tables of runs from the lowest level up: ``tree``, ``node``, ``size``, ``members``, ``states``, ``digest``.

    ``size`` counts the nodes of the tree one level below; the lone node of a tree is its own digest.
    """
    levels = []
    while True:
        others = [c for c in nodes.columns if c not in ("tree", "size", "node", "digest")]
        members = F.sort_array(F.collect_list(F.struct("node", "digest", *others))).alias("members")
        runs = nodes.groupBy("tree", "size", F.floor(F.col("node") / FANOUT).alias("node")).agg(members)
        schema = StructType([*runs.schema, StructField("states", BinaryType()), StructField("digest", BinaryType())])
        levels.append(checkpoint_frame(runs.mapInArrow(_hash_runs, schema)))
        nodes = levels[-1].filter(F.col("size") > FANOUT).select(
            "tree", "node", F.ceil(F.col("size") / FANOUT).alias("size"), "digest"
        )
        if nodes.isEmpty():
            return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """``tree``, ``digest`` of the last node of every tree."""
    tops = [level.filter(F.col("size") <= FANOUT).select("tree", "digest") for level in levels]
    return checkpoint_frame(reduce(DataFrame.union, tops))


def _own_steps(members: pa.Array, states: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The step from every member to its run, and the number of that run."""
    sizes, run, slot = _slots(members)
    digests = _joined(members.flatten().field("digest"))
    steps = np.zeros(len(run), STEP)
    steps["slot"], steps["n"], steps["state"] = slot, sizes[run], _joined(states).view("<u4")
    for away in range(1, FANOUT):
        left = np.flatnonzero(slot + away < sizes[run])
        steps["siblings"][left, slot[left] + away - 1] = digests[left + away]
        steps["siblings"][left + away, slot[left]] = digests[left]
    return steps, run


def _extend_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The paths of all members of runs whose own paths are known."""
    for batch in batches:
        members, above = batch.column("members"), batch.column("path").to_pylist()
        steps, run = _own_steps(members, batch.column("states"))
        lone = batch.column("size").to_numpy()[run] == 1
        paths = [above[r] if alone else step.tobytes() + above[r] for step, r, alone in zip(steps, run.tolist(), lone)]
        at = pa.array(run)
        yield pa.RecordBatch.from_arrays(
            [batch.column("tree").take(at), members.flatten().field("node"), pa.array(paths, pa.binary()), batch.column("subroot").take(at)],
            ["tree", "node", "path", "subroot"],
        )


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest runs with their ``path`` of steps to the root, given that of every tree in ``tops``."""
    known = None
    for level in reversed(levels):
        found = level.filter(F.col("size") <= FANOUT).join(tops, "tree")
        if known is not None:
            found = found.unionByName(level.filter(F.col("size") > FANOUT).join(known, ["tree", "node"]))
        known = found.mapInArrow(_extend_paths, _PATH_SCHEMA)
    return found


def _fold(steps: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """The digests one level up, hashed on from the states kept for the nodes' slots."""
    states = steps["state"].astype(np.uint32)
    for s in range(FANOUT):
        at = np.flatnonzero((s >= steps["slot"]) & (s < steps["n"]))
        own = (steps["slot"][at] == s)[:, None]
        states[at] = absorb_digests(states[at], np.where(own, digests[at], steps["siblings"][at, max(s - 1, 0)]))
    return finish(states, steps["n"].astype(np.uint32))


def _sibling_text(step: np.void) -> bytes:
    return step["siblings"][: max(int(step["n"]), 1) - 1].tobytes().hex().encode()


def _fold_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row's proof and the root that its digest as found leads to."""
    for batch in batches:
        members = batch.column("members")
        own, run = _own_steps(members, batch.column("states"))
        own["n"][batch.column("size").to_numpy()[run] == 1] = 0
        paths = [np.frombuffer(path, STEP) for path in batch.column("path").to_pylist()]
        above = np.zeros((len(paths), max(map(len, paths), default=0)), STEP)
        for i, path in enumerate(paths):
            above[i, : len(path)] = path
        proofs = [b"".join(map(_sibling_text, path)) for path in paths]
        rows = members.flatten()
        current = _joined(rows.field("found")).copy()
        for steps in (own, *(above[run, k] for k in range(above.shape[1]))):
            goes_up = np.flatnonzero(steps["n"])
            current[goes_up] = _fold(steps[goes_up], current[goes_up])
        proof = [sha256(_sibling_text(step) + proofs[r]).hexdigest() for step, r in zip(own, run.tolist())]
        yield pa.RecordBatch.from_arrays(
            [
                rows.field("id"), rows.field("digest"), batch.column("subroot").take(pa.array(run)),
                pa.array(proof), pa.array([row.tobytes() for row in current], pa.binary()),
            ],
            ["id", "leaf", "subroot", "proof", "folded"],
        )


def manifest(rows: DataFrame, columns: list[str], found: Column | None = None, key: str = "doc_id", group: str = "lang") -> DataFrame:
    """The manifest of ``rows``, one leaf each, checked against the rows as found now.

    ``columns`` are hashed as :func:`row_digest` does.  ``found`` is the digest of a row as found
    now, by default the recorded one.  Columns of the result: ``key``, ``leaf``, ``subroot``,
    ``root``, ``proof_sha256`` (a digest of all siblings up to the root), ``folded_root`` and
    ``verified``, whether that is the root.
    """
    leaf = row_digest(*columns)
    name = F.col(group).cast("string")
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"), F.col(key).alias("id"),
        F.unhex(leaf).alias("digest"), F.unhex(leaf if found is None else found).alias("found"),
    )
    trees = _levels(_number(leaves, ["id", "digest"]))
    subroots = _tops(trees).select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    subroots = checkpoint_frame(_number(subroots, ["of"]))
    upper = _levels(subroots)
    last = _tops(upper).select("tree", F.lit(b"").alias("path"), F.lit(b"").alias("subroot"), "digest")
    root = last.first()
    from_subroots = _with_paths(upper, last.drop("digest")).mapInArrow(_extend_paths, _PATH_SCHEMA).select("node", "path")
    tops = subroots.join(from_subroots, "node").select(F.col("of").alias("tree"), "path", F.col("digest").alias("subroot"))
    id_type = leaves.schema["id"].dataType.simpleString()
    folded = _with_paths(trees, checkpoint_frame(tops)).mapInArrow(
        _fold_rows, f"id {id_type}, leaf binary, subroot binary, proof string, folded binary"
    )
    in_hex = lambda name: F.lower(F.hex(name))
    root_text = F.lit(root.digest.hex() if root else None).cast("string")
    return folded.select(
        F.col("id").alias(key), in_hex("leaf").alias("leaf"), in_hex("subroot").alias("subroot"), root_text.alias("root"),
        F.col("proof").alias("proof_sha256"), in_hex("folded").alias("folded_root"), (in_hex("folded") == root_text).alias("verified"),
    )
