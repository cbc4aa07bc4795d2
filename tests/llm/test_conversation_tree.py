"""The conversation prefix tree against a dictionary of all prefixes, on turns made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidewater.llm import conversation_tree as tree


def plain_tree(conversations):
    """Every prefix of every conversation (id -> list of (role, text)), as the tree should report it."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved, found = {}, {}, set()
    for prefix in sorted(members, key=len, reverse=True):
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        leaves[prefix] = sum(leaves[c] for c in children[prefix]) or 1
        saved[prefix] = own + sum(saved[c] for c in children[prefix])
    for prefix, ids in members.items():
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(prefix))
        found.add((ids[0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(ids), len(children[prefix]), leaves[prefix],
                   saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.fixture
def batch_rows(spark):
    """Sets the rows of an Arrow batch, each of which grows its own tree."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(name)
    yield lambda n: spark.conf.set(name, n)
    spark.conf.set(name, old)


@pytest.mark.parametrize("rows", [1, 5, 10000])
def test_nodes_match_all_prefixes(spark, batch_rows, rows):
    rng = random.Random(rows)
    opening = [("user", "Hi"), ("assistant", "Hello, what can I do?"), ("user", "é🙂")]
    conversations = {}
    for i in range(0, 240, 2):
        rest = [(rng.choice(["user", ""]), rng.choice(["yes", "no", "", "Ünter"])) for _ in range(rng.randint(0, 4))]
        conversations[i] = opening[: rng.choice([0, 2, 3, 3])] + rest
    conversations |= {i: opening for i in range(1001, 1030)}
    conversations = {i: turns for i, turns in conversations.items() if turns}
    table = [(i, n if n else None, role or None, text or None, "extra") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(table)
    batch_rows(rows)
    table = spark.createDataFrame(table + [(None, 0, "user", "no conversation", "")], "conv_id long, turn int, role string, text string, key string")
    found = tree.prefix_tree(tree.conversation_keys(table)).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_tree(conversations)


def test_no_conversations_give_no_nodes_and_empty_ones_a_root(spark):
    assert tree.prefix_tree(spark.createDataFrame([], "conv_id long, key binary")).count() == 0
    (root,) = tree.prefix_tree(spark.createDataFrame([(9, b""), (10, b"")], "conv_id long, key binary")).collect()
    assert tuple(root) == (9, 0, None, 2, 0, 1, 0, hashlib.sha256(b"9,10").hexdigest())


def test_branches_find_every_child_in_each_layout():
    branches, labels = tree.Branches(), list(range(255, -1, -1))
    for n, label in enumerate(labels):
        branches.put(label, tree.TreeNode(bytes([label]), b""))
        assert all(branches.get(k).path == bytes([k]) for k in labels[: n + 1])
        assert n == 255 or branches.get(labels[n + 1]) is None
    branches.put(7, tree.TreeNode(b"new", b""))
    assert branches.get(7).path == b"new"
