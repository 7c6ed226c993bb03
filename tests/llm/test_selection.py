"""Importance resampling, exact search and conversation repair against brute force.

All texts, vectors and chats are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderlake.llm import branch_and_bound, conversations
from orderlake.llm.branch_and_bound import largest_products
from orderlake.llm.conversations import repair_conversations, repair_report
from orderlake.llm.importance import rank_highest, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def expected_draw(docs, target):
    found = [(i, *buckets(t)) for i, t in docs]
    here, there = (Counter(b for _, f in texts for b in f) for texts in ([x[1:] for x in found], map(buckets, target)))
    s, t = here.total() + 10000, there.total() + 10000
    gain = lambda b: math.floor(1000 * math.log((there[b] + 1) * s / ((here[b] + 1) * t)))
    rows = []
    for i, n, f in found:
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n])
    drawn = sorted((r for r in rows if r[-1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1]))
    for rank, row in enumerate(drawn[:len(drawn) * 25 // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in rows)


def test_draws_documents_like_the_target(spark):
    r = random.Random(5)
    words = [f"w{i}" for i in range(200)] + ["Éa", "İx", "ẞ", "AB1", "ça"]
    text = lambda n: "".join(r.choice(words) + r.choice(" ,\n-") for _ in range(n))
    docs = [(i, text(r.randrange(60))) for i in range(150)] + [(200, None), (201, ""), (202, "?!"), (203, text(30000)), (None, text(40))]
    docs += docs[:20]
    target = [text(25) for _ in range(10)] + [None, ""]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, rank int, score string").repartition(5)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    assert Counter(map(tuple, resample(frame, aim).collect())) == expected_draw(docs, target)
    assert Counter(map(tuple, resample(frame, aim.limit(0)).collect())) == expected_draw(docs, [])
    assert resample(frame.limit(0), aim).collect() == []


@pytest.mark.parametrize("segments", [1, 3, 16])
def test_ranks_ties_exactly(spark, segments):
    rows = [(i % 300, s) for i, s in enumerate(random.Random(1).choices([5, 5, 5, 7, -2, 100], k=900))]
    frame = spark.createDataFrame(rows, "doc_id long, score long").repartition(7).cache()
    found = sorted((r["rank"], r.score, r.doc_id) for r in rank_highest(frame, 500, 900, segments).collect() if r["rank"])
    assert found == [(n, s, i) for n, (s, i) in enumerate(sorted(((s, i) for i, s in rows), key=lambda x: (-x[0], x[1]))[:500], 1)]


def test_exact_search(spark, monkeypatch):
    monkeypatch.setattr(branch_and_bound, "BYTES_PER_TILE", 4000)  # many tiles
    r = np.random.default_rng(3)
    vectors = {i: r.normal(size=40) * (1 + i % 3) for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 340)} | {340: np.zeros(40), 341: np.ones(3), 342: np.ones(3), 343: np.full(40, 1e5), 350: np.full(40, -1e5)}
    rows = [(i, v.tolist(), 1) for i, v in vectors.items()]
    useless = [(400, None, 1), (401, [None] * 40, 1), (402, [math.nan] * 40, 1), (450, [math.inf] * 40, 1), (451, [], 1), (None, [1.0] * 40, 1)]
    frame = spark.createDataFrame(rows + useless + rows[:9], "vec_id long, embedding array<double>, score int").repartition(4)
    exact = {i: np.floor(256 * v).astype(np.int64) for i, v in vectors.items()}
    expected = []
    for q in (i for i in exact if i % 50 == 0 or i == 341):
        scores = sorted((-int(exact[q] @ v), i) for i, v in exact.items() if i != q and len(v) == len(exact[q]))
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    asked = frame.where("vec_id % 50 = 0 OR vec_id = 341")
    assert sorted(map(tuple, largest_products(asked, frame).collect())) == sorted(expected)
    assert largest_products(asked, frame.limit(0)).collect() == [] == largest_products(frame.limit(0), frame).collect()


def cheapest(rows):
    """Report of one conversation by uniform-cost search over whole audits."""
    numbers = [t for t, _, _ in rows if t is not None]
    seen, faults = set(), []
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text or "")
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    initials = [(r or "")[:1] for _, r, _ in rows]
    report = [max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
              *map(faults.count, ("blank", "duplicate", "truncated")),
              sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))]
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return (*report, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())
        if (i, last) in done:
            continue
        done.add((i, last))
        role = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 5, audit + "I", i, role[0], (*out, role + ":")))
        if i < len(rows):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last, out))
            if faults[i] in ("", "truncated"):
                more = 5 if faults[i] else 0
                heapq.heappush(heap, (cost + more + 1, audit + "R", i + 1, role[0], (*out, f"{role}:{rows[i][2]}")))
                if initials[i] == role[0] or initials[i] == "s" and not last:
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, initials[i], (*out, f"{rows[i][1]}:{rows[i][2]}")))


@pytest.mark.parametrize("size", [4, 48])
def test_repairs_at_least_cost(spark, monkeypatch, size):
    monkeypatch.setattr(conversations, "TURNS_PER_PIECE", size)
    r = random.Random(11)
    chats = defaultdict(list)
    for c in [*range(250), None]:
        for turn in range(r.choice([1, 2, 3, 5, 8, 13, 70])):
            role = r.choice([("user", "assistant")[turn % 2]] * 9 + ["system", "user", "tool", None, ""])
            text = r.choice([f"Text {turn}."] * 12 + ["Cut off", "", None, " \t\n", "Why?", "Again!"])
            if r.random() > 0.05:
                chats[c].append((turn if r.random() > 0.02 else None, role, text))
        chats[c] += chats[c][:1] * (r.random() < 0.2)
    chats = {c: t for c, t in chats.items() if t}
    rows = [(c, *t, "clash") for c, turns in chats.items() for t in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string").repartition(3)
    order = lambda t: [(x is not None, x if x is not None else 0) for x in t]
    expected = {c: cheapest(sorted(t, key=order)) for c, t in chats.items()}
    found = {row.conv_id: tuple(row)[1:] for row in repair_report(frame).collect()}
    assert found == expected
    assert repair_report(frame.limit(0)).collect() == []
    edits = repair_conversations(frame.withColumn("conv_id", frame.conv_id.cast("string"))).where("conv_id = '7'").orderBy("position").collect()
    assert "".join(e.edit for e in edits) == expected[7][6] and sum(e.cost for e in edits) == expected[7][5]
