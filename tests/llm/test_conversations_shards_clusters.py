"""Conversation repair, sharding and centroid clustering against plain
versions, on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest

from reviewgate.llm import centroids, conversation_repair, sharding

TURNS = "conv_id bigint, turn bigint, role string, text string"


def plain_repair(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, audit and repaired text by trying all edits."""
    seen, faults = set(), []
    for role, text in rows:
        ending = text.rstrip(" \t\n\x0b\f\r")
        faults.append("b" if not ending else "d" if (role, text) in seen else "" if ending[-1] in ".!?" else "t")
        seen.add((role, text))

    def fits(before: str, new: str) -> bool:
        return {"": "su", "s": "u", "u": "a", "a": "u"}[before].find(new) >= 0

    @lru_cache(maxsize=None)
    def best(i: int, before: str, inserted: int) -> tuple:
        ways = [(0, "", ())] if i == len(rows) and before in ("", "a") else []
        if inserted < 3:
            for role in ("user", "assistant"):
                if fits(before, role[0]):
                    cost, audit, lines = best(i, role[0], inserted + 1)
                    ways.append((cost + 5, "I" + audit, (f"{role}:", *lines)))
        if i < len(rows):
            (role, text), fault = rows[i], faults[i]
            cost, audit, lines = best(i + 1, before, 0)
            ways.append((cost + 2, "D" + audit, lines))
            for edit, new in (("K", role), ("R", "user"), ("R", "assistant")):
                if fault in ("", "t") and new and fits(before, new[0]):
                    cost, audit, lines = best(i + 1, new[0], 0)
                    ways.append((cost + (edit == "R") + 5 * (fault == "t"), edit + audit, (f"{new}:{text}", *lines)))
        return min(ways, default=(math.inf, "", ()))

    cost, audit, lines = best(0, "", 0)
    return cost, audit, "\n".join(lines)


def made_up_turns(n: int = 60, seed: int = 4) -> list[tuple]:
    """Made-up chat turns, many of them deliberately broken."""
    rng = random.Random(seed)
    rows = []
    for conv in range(n):
        for turn in range(rng.choice([1, 2, 5, 9, 30])):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.3 else ("user", "assistant")[turn % 2]
            if turn == 0 and rng.random() < 0.3:
                role = "system"
            role = rng.choice([None, "tool", "system"]) if rng.random() < 0.04 else role
            text = rng.choice(["", " \n", "again.", "cut off", None]) if rng.random() < 0.3 else f"Line {rng.random()}.\n"
            rows.append((conv, None if rng.random() < 0.02 else turn, role, text))
    return rows + rows[10:13] + [(None, 0, "user", "No conversation.")]


@pytest.mark.parametrize("chunk_bits", [1, 2, 12])
def test_repairs_equal_trying_all_edits(spark, monkeypatch, chunk_bits):
    """Also with chunks of two and four messages, which need fix-up passes."""
    monkeypatch.setattr(conversation_repair.plan_repairs, "__defaults__", (chunk_bits,))
    turns = made_up_turns()
    by_conv = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            by_conv[conv].append((turn is not None, turn or 0, role or "", text or ""))
    table = spark.createDataFrame([(*t, 1) for t in turns], TURNS + ", place int").repartition(5)
    found = {r.conv_id: r for r in conversation_repair.repair_report(table).collect()}
    assert set(found) == set(by_conv)
    for conv, rows in by_conv.items():
        rows.sort()
        cost, audit, text = plain_repair([r[2:] for r in rows])
        row, known = found[conv], [r[1] for r in rows if r[0]]
        assert (row.cost, row.audit) == (cost, audit)
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.gaps == (max(known) - min(known) + 1 - len(set(known)) if known else 0)
        initials = [r[2][:1] for r in rows]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    assert len({r.cost for r in found.values()}) > 10


def test_repair_of_an_empty_table(spark):
    assert conversation_repair.repair_report(spark.createDataFrame([], TURNS)).count() == 0


def split_pairs(rows, group) -> float:
    """The share of pairs of linked rows that lie in different shards."""
    together, pairs = 0, 0
    for shards in group(rows).values():
        n, held = len(shards), Counter(shards)
        pairs += n * (n - 1)
        together += sum(k * (k - 1) for k in held.values())
    return 1 - together / pairs if pairs else 0.0


def by_text(rows) -> dict:
    groups = defaultdict(list)
    for r in rows:
        if r.text is not None:
            groups[r.text].append(r.shard)
    return groups


def assert_even(rows, shards: int):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("kind", ["pairs", "one large group", "mixed"])
def test_shards_are_even_and_keep_groups_together(spark, kind):
    texts = {"pairs": [f"t{i // 2}" for i in range(1_200)],
             "one large group": ["same"] * 500 + [f"t{i}" for i in range(1_003)],
             "mixed": [None] * 40 + [f"t{i % 61}" for i in range(700)] + [f"u{i}" for i in range(277)]}[kind]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, shard string")
    rows = sharding.assign_shards(docs, ["text"]).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert_even(rows, 8)
    # The large group fills two shards and part of a third at best, which splits 0.66 of its pairs.
    assert split_pairs(rows, by_text) < {"pairs": 0.1, "one large group": 0.72, "mixed": 0.2}[kind]


def test_shards_of_few_rows_and_two_kinds_of_links(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert sharding.assign_shards(empty, ["text"]).count() == 0
    few = spark.createDataFrame([(None, None), (1, "a"), (1, "a")], "doc_id bigint, text string")
    assert_even(sharding.assign_shards(few, ["text"], shards=2).collect(), 2)
    rows = [(i, f"t{i // 3}", f"h{i // 9}") for i in range(900)]
    both = sharding.assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string, host string"), ["text", "host"]).collect()
    assert_even(both, 8)
    assert split_pairs(both, by_text) < 0.2


def plain_clusters(vectors: dict[int, list[float]], k: int, rounds: int, scale: int, seed: int):
    whole = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}
    order = sorted(whole, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centres = [whole[i] for i in order[:k]]

    def assigned():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres)) for i, v in whole.items()}

    for _ in range(rounds):
        members = defaultdict(list)
        for i, (_, n) in assigned().items():
            members[n].append(whole[i])
        for n, own in members.items():
            centres[n] = [sum(column) // len(own) for column in zip(*own)]
    return assigned(), centres


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(5)
    vectors = {i: (rng.normal(size=6) + 3 * (i % 5)).astype(np.float32).tolist() for i in range(400)}
    vectors[7] = vectors[8]
    bad = [(1000, None), (1001, [1.0] * 5), (1002, [1.0] * 5 + [None]), (1003, [float("nan")] * 6), (1004, [float("inf")] + [0.0] * 5)]
    table = spark.createDataFrame([*vectors.items(), *bad], "vec_id bigint, embedding array<float>").repartition(3)
    rows, centres = centroids.cluster_vectors(table, components=6, clusters=7, rounds=4, scale=64)
    want, want_centres = plain_clusters(vectors, 7, 4, 64, centroids.SEED)
    assert {r.vec_id: (r.distance, r.cluster) for r in rows.collect()} == want
    assert centres == want_centres
    assert centroids.cluster_vectors(table.where("vec_id > 999"), components=6)[0].count() == 0
    few, _ = centroids.cluster_vectors(table.where("vec_id < 3"), components=6)
    assert {r.distance for r in few.collect()} == {0}


def test_pivots_spare_exact_distances():
    rng = np.random.default_rng(6)
    centres = rng.integers(-50_000, 50_000, (20, 8))
    vectors = np.repeat(centres, 50, axis=0) + rng.integers(-900, 900, (1_000, 8))
    pivots = centres[:6]
    cluster, best, exact = centroids.nearest(vectors, centroids.to_pivots(vectors, pivots), centres, pivots)
    every = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (best == every.min(axis=1)).all()
    assert exact < every.size / 4
