"""The prefix tree of a conversation corpus: which openings conversations share, and what sharing them would save.

A conversation becomes a key: the fixed-width ids of its turns, one after the other.  Keys are sorted across the cluster,
and every batch of them grows an adaptive radix tree, whose nodes change their layout as children come in and keep
unbranched stretches in one piece.  Only depths that end a turn give nodes.  The nodes on the way to the first and the last
key of a batch may go on in other batches; their sums are merged afterwards.  So neither an opening nor a whole
conversation that very many share meets in one task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import store
from tidewater.session import run_folder

DIGEST_BYTES = 12
TURN_BYTES = DIGEST_BYTES + 4
IDS_A_PIECE = 1000
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODES = """is_open boolean, node_key binary, parent_key binary, above array<binary>, conv_id long, depth long, parent_conv_id long,
n_convs long, n_children long, n_leaves long, saved_tokens long, last_bytes long, ends_sha256 string,
ends array<struct<first:long,ids:string>>"""


def conversation_keys(conversations: DataFrame) -> DataFrame:
    """``(conv_id, key)`` of conversations given as rows ``conv_id, turn, role, text``.

    A turn's id is a digest of its role and text, followed by the text's length in bytes.  Turns go by number, those
    without one first, and under one number by role and id.  A null role or text is an empty one; rows without a
    ``conv_id`` belong to no conversation and are left out.  Only ids are moved, never texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text)), 1, 2 * DIGEST_BYTES)
    turn = F.struct("turn", role.alias("role"), F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0")).alias("id"))
    turns = conversations.where("conv_id is not null").select("conv_id", turn.alias("t"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).getField("id").alias("ids"))
    return ordered.select("conv_id", F.unhex(F.array_join("ids", "")).alias("key"))


class Branches:
    """Children of a tree node by their first byte, in a layout that grows with their number.

    Up to 16 children stand beside a list of their bytes; up to 48 are found through a table of 256 places; more fill a
    table of 256 children.
    """

    __slots__ = ("labels", "nodes")

    def __init__(self) -> None:
        self.labels, self.nodes = bytearray(), []

    def place(self, label: int) -> int:
        """Where the child of a byte stands, or -1."""
        if len(self.nodes) == 256:
            return label
        return self.labels[label] - 1 if len(self.labels) == 256 else self.labels.find(label)

    def get(self, label: int) -> TreeNode | None:
        """The child of a byte."""
        at = self.place(label)
        return self.nodes[at] if at >= 0 else None

    def put(self, label: int, node: TreeNode) -> None:
        """Add or replace the child of a byte."""
        at = self.place(label)
        if at >= 0:
            self.nodes[at] = node
            return
        if len(self.nodes) == 16:
            table = bytearray(256)
            for i, known in enumerate(self.labels):
                table[known] = i + 1
            self.labels = table
        elif len(self.nodes) == 48:
            self.nodes = [self.nodes[i - 1] if i else None for i in self.labels]
            self.labels = bytearray()
            self.nodes[label] = node
            return
        self.nodes.append(node)
        if len(self.nodes) > 16:
            self.labels[label] = len(self.nodes)
        else:
            self.labels.append(label)


class TreeNode:
    """A node of the radix tree: the bytes that lead to it without a branch, one of its keys, and where equal keys lie."""

    __slots__ = ("path", "key", "rows", "branches")

    def __init__(self, path: bytes, key: bytes, rows: range | None = None):
        self.path, self.key, self.rows, self.branches = path, key, rows, Branches()


def insert(root: TreeNode, key: bytes, rows: range) -> None:
    """Add a key that is not in the tree yet, splitting the path on which it leaves or ends."""
    above, label, node, at = root, 0, root, 0
    while True:
        path = node.path
        if not key.startswith(path, at):
            shared = len(os.path.commonprefix([path, key[at : at + len(path)]]))
            upper = TreeNode(path[:shared], key)
            upper.branches.put(path[shared], node)
            node.path = path[shared + 1 :]
            above.branches.put(label, upper)
            node, path = upper, upper.path
        at += len(path)
        if at == len(key):
            node.rows = rows
            return
        above, label = node, key[at]
        node, at = above.branches.get(label), at + 1
        if node is None:
            above.branches.put(label, TreeNode(key[at:], key, rows))
            return


def turn_nodes(root: TreeNode) -> list[list]:
    """``[depth, parent's place, key, rows]`` of every turn-aligned depth of the tree, parents before children."""
    found, waiting = [[0, -1, root.key, root.rows]], [(child, 0, 0) for child in root.branches.nodes if child]
    while waiting:
        node, start, parent = waiting.pop()
        end = start + 1 + len(node.path)
        for depth in range(start // TURN_BYTES + 1, end // TURN_BYTES + 1):
            found.append([depth, parent, node.key, node.rows if depth * TURN_BYTES == end else None])
            parent = len(found) - 1
        waiting.extend((child, end, parent) for child in node.branches.nodes if child)
    return found


def _node_key(prefix: bytes) -> bytes:
    return hashlib.md5(prefix).digest()


def batch_nodes(keys: list[bytes], conv_ids: list[int]) -> list[tuple]:
    """Nodes of the conversations of one batch, sorted by key and id, in the form ``NODES``.

    Open nodes, which other batches may share, leave out what their open children hold.
    """
    root, start = TreeNode(b"", keys[0]), 0
    for i in range(1, len(keys) + 1):
        if i == len(keys) or keys[i] != keys[start]:
            insert(root, keys[start], range(start, i))
            start = i
    nodes = turn_nodes(root)
    size = len(nodes)
    members, least = [0] * size, [None] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    is_open, last_bytes = [False] * size, [0] * size
    for i in range(size - 1, -1, -1):
        depth, parent, key, rows = nodes[i]
        end = depth * TURN_BYTES
        is_open[i] = keys[0].startswith(key[:end]) or keys[-1].startswith(key[:end])
        last_bytes[i] = int.from_bytes(key[end - 4 : end], "big") if depth else 0
        if rows:
            members[i] += len(rows)
            least[i] = min(conv_ids[rows[0]], least[i] if least[i] is not None else conv_ids[rows[0]])
        if not is_open[i]:
            leaves[i] += not children[i]
            saved[i] += (members[i] - 1) * last_bytes[i]
        if parent >= 0:
            members[parent] += members[i]
            least[parent] = least[i] if least[parent] is None else min(least[parent], least[i])
            if not is_open[i]:
                children[parent] += 1
                leaves[parent] += leaves[i]
                saved[parent] += saved[i]
    found = []
    for i, (depth, parent, key, rows) in enumerate(nodes):
        ids = [str(conv_ids[r]) for r in rows or ()]
        above = node_key = digest = pieces = None
        if is_open[i]:
            above = [_node_key(key[: d * TURN_BYTES]) for d in range(depth + 1)]
            node_key = above[-1]
            pieces = [{"first": int(ids[j]), "ids": ",".join(ids[j : j + IDS_A_PIECE])} for j in range(0, len(ids), IDS_A_PIECE)]
        else:
            digest = hashlib.sha256(",".join(ids).encode()).hexdigest() if ids else NO_ENDS
        under_open = parent >= 0 and is_open[parent]
        found.append((is_open[i], node_key, _node_key(key[: (depth - 1) * TURN_BYTES]) if under_open else None, above, least[i], depth,
                      None if under_open or parent < 0 else least[parent], members[i], children[i], leaves[i], saved[i], last_bytes[i],
                      digest, pieces))
    return found


def _grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in NODES.replace("struct<first:long,ids:string>", "struct").split(",")]
    for batch in batches:
        if len(batch):
            yield pd.DataFrame(batch_nodes([bytes(k) for k in batch["key"]], batch["conv_id"].tolist()), columns=names).astype(
                {"parent_conv_id": "Int64"})


def _hash_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Checksum of each node's id list from its pieces, which come in order; only one piece is looked at at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch["node_key"], batch["ids"]):
            if key == node:
                digest.update(f",{ids}".encode())
                continue
            if digest:
                done.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["node_key", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node_key", "ends_sha256"])


def prefix_tree(keys: DataFrame) -> DataFrame:
    """All nodes of the prefix tree of ``keys`` (``conv_id`` unique, ``key`` from :func:`conversation_keys`, maybe empty).

    A node stands for one opening of ``depth`` turns and is named by the smallest ``conv_id`` that has it, which together
    with the depth is unique.  ``n_convs`` have the opening, ``n_children`` is the number of ways it goes on, ``n_leaves``
    counts the nodes below (or itself) without any, and ``saved_tokens`` adds up, over the node and all below it, the bytes
    of the last turn for every conversation but one.  ``ends_sha256`` is a checksum of the ids of the conversations that end
    there, ascending and joined by commas.  The root has depth 0 and no parent; without conversations there are no nodes.

    Work and memory go by batch; only the path above the borders of a batch is written once per depth, so a conversation
    of very many turns at a border costs the square of its turns.
    """
    folder = run_folder(keys.sparkSession, "conversation-tree")
    keys = store(keys.select("conv_id", "key"), f"{folder}/keys")
    parts = store(keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInPandas(_grow, NODES), f"{folder}/parts")
    border = parts.where("is_open")
    summed = store(border.groupBy("node_key").agg(
        F.min("conv_id").alias("conv_id"), F.first("parent_key").alias("parent_key"), F.first("above").alias("above"), F.first("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.first("last_bytes").alias("last_bytes")),
        f"{folder}/border")
    below = summed.where("parent_key is not null").groupBy(F.col("parent_key").alias("node_key")).agg(F.count(F.lit(1)).alias("n_open"))
    whole = summed.join(below, "node_key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("n_open", F.lit(0)))
    own = whole.select(F.explode("above").alias("node_key"), (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
                       (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("last_bytes")).alias("saved_tokens"))
    totals = own.groupBy("node_key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    pieces = border.select("node_key", F.inline("ends")).repartition("node_key").sortWithinPartitions("node_key", "first")
    ends = pieces.select("node_key", "ids").mapInPandas(_hash_pieces, "node_key binary, ends_sha256 string")
    merged = whole.drop("n_leaves", "saved_tokens").join(totals, "node_key").join(ends, "node_key", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))).withColumn("parent_conv_id", F.lit(None).cast("long"))
    columns = ["parent_key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = summed.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("named"))
    nodes = parts.where("not is_open").select(columns).unionByName(merged.select(columns)).join(parents, "parent_key", "left")
    return nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "named")).select(columns[1:])
