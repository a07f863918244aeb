"""Prefix trees and repairs of conversations against plain versions of themselves. All chat turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from panelforge.llm import repair, trie
from panelforge.llm.turns import digest_parts

SCHEMA = "conv_id long, turn long, role string, text string, digest int, path string, edits int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def table(spark, convs):
    """Turns in any order, with columns whose names the operators use inside."""
    rows = [(c, None if k == 0 else k, role, text, 1, "x", 2) for c, turns in convs.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("size", [200_000, 40, 5])
def test_trie(spark, monkeypatch, size):
    monkeypatch.setattr(trie, "TURNS_PER_TASK", size)
    rng = random.Random(2)
    say = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["", None, "é", "ab", "a long answer"]))
    convs = {c: [say() for _ in range(rng.randint(1, 5))] for c in range(60)}
    convs |= {c: [("user", "same"), ("assistant", "answer")] for c in range(100, 140)}
    convs |= {200: [("user", str(k)) for k in range(300)], 201: [("user", str(k)) for k in range(250)], 202: []}
    filled = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in convs.items()}
    nodes = {}
    for c, turns in filled.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append(c)
    children, leaves, saved = dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0)
    for n, members in nodes.items():
        if n:
            children[n[:-1]] += 1
        for d in range(len(n) + 1):
            saved[n[:d]] += (len(members) - 1) * len(n[-1][1]) if n else 0
    for n in nodes:
        for d in range(len(n) + 1):
            leaves[n[:d]] += not children[n]
    expected = [
        (min(m), len(n), min(nodes[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n], sha(",".join(str(c) for c in sorted(m) if filled[c] == n)))
        for n, m in nodes.items()
    ]
    ids = spark.createDataFrame([(c,) for c in convs] * 2, "conv_id long")
    got = [tuple(r) for r in trie.prefix_trie(table(spark, convs), ids).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_trie_of_nothing_and_of_a_conversation_without_id(spark):
    assert trie.prefix_trie(table(spark, {})).count() == 0
    got = trie.prefix_trie(table(spark, {None: [("user", "hi")], 4: [("user", "hi")]})).orderBy("depth").collect()
    assert [(r["conv_id"], r["depth"], r["n_convs"], r["ends_sha256"]) for r in got] == [(4, 0, 2, sha("")), (4, 1, 2, sha("4"))]


def plain_search(turns):
    """The least cost, and the first audit by letters, over all edit strings with few insertions."""
    best = None
    for inserts in itertools.product(range(3), repeat=len(turns) + 1):
        for letters in itertools.product("DKR", repeat=len(turns)):
            order, roles, cost = "", "", 3 * sum(inserts)
            out = []
            for k in range(len(turns) + 1):
                order += "I" * inserts[k]
                out += [None] * inserts[k]
                if k < len(turns):
                    order += letters[k]
                    initial, fault = turns[k]
                    if letters[k] == "D":
                        cost += 4
                    elif fault in ("blank", "duplicate"):
                        cost = None
                        break
                    else:
                        cost += 3 * (fault == "truncated") + 3 * (letters[k] == "R")
                        out.append(initial if letters[k] == "K" else None)
            if cost is None or (best and (cost, order) >= best):
                continue
            for start in ("", "s"):
                n = len(out) - len(start)
                want = start + "ua" * (n // 2)
                if n % 2 == 0 and n >= 2 * len(start) and all(o in (w, None) and not (o is None and w == "s") for o, w in zip(out, want)):
                    best = cost, order
    return best[1], best[0]


def test_cheapest_edits():
    rng = random.Random(4)
    for _ in range(150):
        turns = [(rng.choice("uuaas "), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 4))]
        assert repair.cheapest_edits(turns) == plain_search(turns), turns


def test_edits_of_long_conversations():
    rng = random.Random(5)
    turns = [(rng.choice("ua"), rng.choice(["", "", "blank", "truncated"])) for _ in range(20_000)]
    edits, cost = repair.cheapest_edits(turns)
    assert cost == repair.least_costs(turns)[0][""] and len(edits) >= 20_000
    assert repair.cheapest_edits([("s", "")] * 5000)[1] == 4 + 3 * 4998


def test_repair(spark):
    convs = {
        1: [("system", "Be kind."), ("user", "Hi."), ("user", "Hi."), ("user", " "), ("assistant", "Hello.")],
        2: [("user", "One?"), ("user", "Two?"), ("assistant", "Cut")],
        3: [("assistant", None)],
        4: [(None, "Who?"), ("assistant", "Me.")],
    }
    got = repair.repair_conversations(table(spark, convs)).orderBy("conv_id", "place").collect()
    assert [tuple(r) for r in got] == [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hi."), (1, 3, "assistant", "Hello."),
        (2, 1, "user", "One?"), (2, 2, "assistant", ""), (2, 3, "user", "Two?"), (2, 4, "assistant", "Cut"),
        (4, 1, "user", "Who?"), (4, 2, "assistant", "Me."),
    ]
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,)], "conv_id long")
    report = {r[0]: tuple(r)[1:] for r in repair.audit_conversations(table(spark, convs), ids).collect()}
    assert report[1] == (0, 1, 1, 0, 2, 8, "KKDDK", sha("system:Be kind.\nuser:Hi.\nassistant:Hello."))
    assert report[2] == (0, 0, 0, 1, 1, 6, "KIKK", sha("user:One?\nassistant:\nuser:Two?\nassistant:Cut"))
    assert report[3] == (0, 1, 0, 0, 0, 4, "D", sha("")) and report[5] == (0, 0, 0, 0, 0, 0, "", sha(""))


def test_digests_join_the_parts_of_a_key():
    assert list(digest_parts([(None, b"a"), (None, b"b"), (1, b"")])) == [(None, sha("ab")), (1, sha(""))]
    assert re.fullmatch("[0-9a-f]{64}", sha("")) and not list(digest_parts([]))
