"""Embedding near-duplicates, conversation repair and lexical search against brute force.

All texts, chat turns and vectors are made up for the tests.
"""

import hashlib
import math
import random
import re
from itertools import product

import numpy as np
import pytest

from grouprisk.llm import conversations, embedding_dedup, lexical_search


@pytest.mark.parametrize("block", [4_096, 16])
def test_near_duplicate_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "_BLOCK", block)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 16))
    rows = [(i * 3, (centres[i % 12] + rng.normal(size=16) * 0.05 * (i % 7)).tolist(), i % 2) for i in range(240)]
    rows += [(1_000 + i, rows[5][1], 1) for i in range(40)] + [(2_000, rows[5][1], 0), (2_001, rows[5][1], None)]
    rows += [(3_000, None, 1), (3_001, [0.0] * 16, 1), (3_002, [None] * 16, 1), (3_003, [float("nan")] * 16, 1),
             (3_004, [], 1), (3_005, [1e300] * 16, 1), (3_006, [1e-300] * 16, 1)]
    good = [r for r in rows if r[2] is not None and not 3_000 <= r[0] <= 3_004]
    units = np.array([np.array(v) / max(v, key=abs) * np.sign(max(v, key=abs)) for _, v, _ in good])
    units /= np.linalg.norm(units, axis=1)[:, None]
    label = np.array([r[2] for r in good])
    near = (units @ units.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(good), dtype=bool)
    component = {r[0]: r[0] for r in rows}
    for _ in good:
        for i, r in enumerate(good):
            component[r[0]] = min([component[r[0]], *(component[good[j][0]] for j in np.flatnonzero(near[i]))])
    want = {r[0]: (0, r[0]) for r in rows} | {r[0]: (int(near[i].sum()), component[r[0]]) for i, r in enumerate(good)}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in embedding_dedup.near_duplicate_vectors(df).collect()}
    assert got == want
    assert embedding_dedup.near_duplicate_vectors(df.limit(0)).count() == 0


def test_vectors_near_the_limit_are_found():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(2, 20_000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b /= np.linalg.norm(b, axis=1)[:, None]
    b = 0.93 * a + math.sqrt(1 - 0.93 ** 2) * b
    same = embedding_dedup.bucket_keys(a) == embedding_dedup.bucket_keys(b)
    assert same.any(axis=1).mean() > 0.998


def cheapest_by_search(pattern: str) -> tuple[int, str]:
    """The least of all strings of edits with up to three insertions."""
    sound = re.compile("(s?(ua)+)?")
    found = []
    for size in range(len(pattern) + 4):
        for edits in product("DIKR", repeat=size):
            if size - edits.count("I") != len(pattern):
                continue
            options, cost, at = {""}, 0, 0
            for e in edits:
                turn = "" if e == "I" else pattern[at]
                at += e != "I"
                cost += {"D": 3, "I": 2, "K": 0, "R": 2}[e] + (e in "KR" and turn.isupper())
                if e in "KR" and turn == "-":
                    options = set()
                options = {o + x for o in options for x in {"D": [""], "K": [turn.lower()]}.get(e, "ua")}
            if any(sound.fullmatch(o) for o in options):
                found.append((cost, "".join(edits)))
    return min(found)


def test_cheapest_edits(monkeypatch):
    patterns = ["".join(p) for n in range(4) for p in product("suaxUA-", repeat=n)]
    want = {p: cheapest_by_search(p) for p in patterns}
    assert {p: conversations.cheapest_edits(p) for p in patterns} == want
    long = ["".join(random.Random(i).choices("suaxSUAX-", k=14)) for i in range(60)]
    whole = [conversations.cheapest_edits(p) for p in long]
    for block in (1, 2, 5):
        monkeypatch.setattr(conversations, "_BLOCK", block)
        assert {p: conversations.cheapest_edits(p) for p in patterns} == want
        assert [conversations.cheapest_edits(p) for p in long] == whole


def test_conversations(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
            (2, 5, "assistant", "So it is! \n"), (2, 5, "assistant", "So it is! \n"), (2, 8, "user", "why"), (2, None, "user", " \t"),
            (3, 0, "tool", "x."), (3, 1, None, None), (None, 1, "user", "Lone.")]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, place string, id int")
    every = spark.createDataFrame([(i,) for i in (1, 2, 3, 9, None)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in conversations.repair_conversations(df.repartition(3), every).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hi?", "assistant:Hello.")),
        2: (2, 1, 1, 1, 1, 11, "DIKDD", sha("user:", "assistant:So it is! \n")),
        3: (0, 1, 0, 0, 1, 6, "DD", sha()),
        9: (0, 0, 0, 0, 0, 0, "", sha()),
        None: (0, 0, 0, 0, 0, 2, "KI", sha("user:Lone.", "assistant:"))}
    assert conversations.repair_conversations(df.limit(0)).count() == 0


def test_ranked_search(spark, monkeypatch):
    for name, size in (("_TILE_TERMS", 50), ("_TILE_DOCS", 16), ("BLOCK_ITEMS", 10)):
        monkeypatch.setattr(lexical_search, name, size)
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdéABC01", k=rng.randint(1, 3))) for _ in range(150)]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    docs = [(i, text(rng.randint(0, 60)), "x") for i in range(150)] + [(900, None, "x"), (901, "!?", "x"), (902, "　 x", "x")]
    docs += [(950 + i, docs[7][1], "x") for i in range(15)]
    items = [(i, text(rng.randint(1, 12)), 1) for i in range(30)] + [(7, text(5), 1), (40, None, 1), (41, "zzzz", 1), (None, "a", 1)]
    terms = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(lexical_search.TERM_REGEX, t or "")]
    held = {i: terms(t) for i, t, _ in docs}
    full = [i for i in held if held[i]]
    total, want = sum(map(len, held.values())), set()
    df = {w: sum(w in set(held[i]) for i in full) for i in full for w in set(held[i])}
    for item in {i for i, *_ in items if i is not None}:
        asked = {w for i, t, _ in items if i == item for w in terms(t)} & set(df)
        scores = []
        for i in full:
            m = 10 + 90 * len(held[i]) * len(full) // total
            score = sum(math.floor(1_000 * math.log((2 * len(full) + 2) / (2 * df[w] + 1)))
                        * (10 ** 9 * tf // (1_000 * tf + 8 * m)) for w in asked if (tf := held[i].count(w)))
            scores.append((-score, i))
        want |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1) if s}
    documents = spark.createDataFrame(docs, "doc_id long, text string, n string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string, term int")
    assert {tuple(r) for r in lexical_search.search_documents(documents, asked).collect()} == want
    assert lexical_search.search_documents(documents.limit(0), asked).count() == 0
    assert lexical_search.search_documents(documents, asked.limit(0)).count() == 0
