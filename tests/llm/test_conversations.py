"""Prefix nodes and repairs of conversations against plain versions that try everything; all turns are made up."""

import hashlib
import random
import re
from collections import defaultdict
from heapq import heappop, heappush

import numpy as np
import pytest

from rupeelens.llm import conversation_repair, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, turns string"


def made_up(n: int, seed: int = 3) -> list[tuple]:
    """Conversations that share many openings, whole copies among them; the last column clashes with the operator's own."""
    rng = random.Random(seed)
    rows = [(c, t, "user" if t % 2 else "assistant", rng.choice(["ä", "bb"]), "x") for c in range(n) for t in range(rng.choice([1, 2, 3, 6]))]
    return [*rows, (900, None, None, None, None), (901, 1, "user", "long " * 50_000, None), (None, 1, "user", "a", None)]


def plain_nodes(conversations: dict) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])

    def subtree(node):
        return [node, *(below for child in children.get(node, ()) for below in subtree(child))]

    found = set()
    for node, ids in members.items():
        below = subtree(node)
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(map(str, sorted(c for c in ids if conversations[c] == node)))
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(x not in children for x in below)
        found.add((min(ids), len(node), parent, len(ids), len(children.get(node, ())), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("block_turns", [1, 7, 500_000])
def test_prefix_nodes_equal_the_plain_version(spark, block_turns):
    rows = made_up(150)
    gathered = conversation_trie.gather_turns(spark.createDataFrame(rows, SCHEMA))
    gathered = gathered.unionByName(spark.sql("SELECT 77777L AS conv_id, slice(turns, 1, 0) AS turns FROM {g} LIMIT 1", g=gathered))
    conversations = defaultdict(tuple, {77777: ()})
    for conv_id, turn, role, text, _ in sorted(rows[:-1], key=lambda row: (row[0], row[1] or 0)):
        conversations[conv_id] += ((role or "", text or ""),)
    nodes = [tuple(row) for row in conversation_trie.prefix_nodes(gathered, block_turns).collect()]
    assert len(nodes) == len(set(nodes))
    assert set(nodes) == plain_nodes(conversations)


def test_no_conversations_have_no_nodes(spark):
    assert conversation_trie.prefix_nodes(conversation_trie.gather_turns(spark.createDataFrame([], SCHEMA))).count() == 0


def test_range_minimum_and_extents():
    rng = np.random.default_rng(4)
    for n in (1, 2, 3, 64, 101):
        values = rng.integers(0, 4, n)
        table, start, least = conversation_trie.RangeMin(values), np.arange(n), rng.integers(0, 5, n)
        right, left = table.right_end(start, least), table.left_end(start, least)
        for i in range(n):
            assert right[i] == next((j - 1 for j in range(i + 1, n) if values[j] < least[i]), n - 1)
            assert left[i] == next((j for j in range(i, 0, -1) if values[j] < least[i]), 0)
            assert table.over(np.array([i]), np.array([n - 1])) == values[i:].min()


def best_by_search(initials: list[str], faults: list) -> tuple[int, str]:
    """The cheapest, alphabetically first edits, by trying all of them in that order."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, row, roles = heappop(queue)
        if row == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        options = [(5, "I", 0, role) for role in "ua"]
        if row < len(initials):
            options.append((2, "D", 1, ""))
            if faults[row] not in ("blank", "duplicate"):
                staying = 5 * (faults[row] == "truncated")
                options += [(staying, "K", 1, initials[row] or "?"), *((staying + 1, "R", 1, role) for role in "ua")]
        for extra, edit, step, role in options:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heappush(queue, (cost + extra, edits + edit, row + step, roles + role))


def test_edits_equal_an_exhaustive_search():
    rng = random.Random(6)
    for _ in range(400):
        initials = [rng.choice(["s", "u", "u", "a", "a", "x", ""]) for _ in range(rng.randint(0, 5))]
        faults = [rng.choice([None, None, None, "blank", "duplicate", "truncated"]) for _ in initials]
        assert conversation_repair.cheapest_edits(initials, faults) == best_by_search(initials, faults)


def test_repaired_conversations(spark):
    rows = [
        *[(1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Yes! \n", "x")],
        *[(2, 0, "user", "Hello.", None), (2, 0, "user", "Hello.", None), (2, 5, "user", "So?", None), (2, 6, "assistant", " \t", None)],
        *[(3, None, None, None, None), (4, None, "user", "no full stop", None)],
        *[(5, t, "user" if t % 2 == 0 else "assistant", f"{t} " + "long " * 9000 + ".", None) for t in range(40)],
    ]
    found = {r["conv_id"]: r for r in conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    shown = {c: tuple(r)[1:8] for c, r in found.items()}
    assert shown[1] == (0, 0, 0, 0, 0, 0, "KKK")
    # One greeting is a repetition; the question becomes the answer that was missing, and the blank turn goes.
    assert shown[2] == (4, 1, 1, 0, 2, 5, "KDRD")
    assert [tuple(turn) for turn in found[2]["repaired"]] == [("user", "Hello."), ("assistant", "So?")]
    assert shown[3] == (0, 1, 0, 0, 0, 2, "D")
    assert shown[4] == (0, 0, 0, 1, 0, 2, "D")
    assert shown[5] == (0, 0, 0, 0, 0, 0, "K" * 40)
    assert conversation_repair.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
