"""Ranked search, nearest vectors and chat repair against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import chat_repair, pivot_index, ranked_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text: str | None) -> Counter:
    return Counter(re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain_ranks(docs: list[tuple], items: dict, k: int) -> list[tuple]:
    counted = [(doc_id, terms(text)) for doc_id, text in docs if terms(text)]
    documents, length = len(counted), sum(sum(c.values()) for _, c in counted)
    held_by = Counter(term for _, c in counted for term in c)
    found = []
    for item, asked in items.items():
        scored = []
        for doc_id, c in counted:
            longer = 10 + 90 * sum(c.values()) * documents // length
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * held_by[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * longer))
                for t in asked if t in c
            )
            if score > 0:
                scored.append((-score, doc_id))
        found += [(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k])]
    return sorted(found)


@pytest.mark.parametrize("group_docs", [7, 1 << 16])
def test_ranks_equal_plain_ranks(spark, monkeypatch, group_docs):
    monkeypatch.setattr(ranked_search, "GROUP_DOCS", group_docs)
    monkeypatch.setattr(ranked_search, "SEARCHED_TERMS", 60)
    rng = random.Random(3)
    words = [f"w{n}" for n in range(60)] + ["Été", "don't", "x-1"]
    weights = [1 / (n + 1) for n in range(len(words))]
    docs = [(n, " ".join(rng.choices(words, weights, k=rng.randint(1, 80))), n) for n in range(150)]
    docs += [(150, None, 0), (151, "", 0), (152, " .. ", 0), (153, "w1 " * 20_000, 0), (154, docs[3][1], 0), (155, docs[3][1], 0)]
    items = [(n, " ".join(rng.choices(words, k=12))) for n in range(8)] + [(8, None), (9, "nowhere"), (0, "w1 W2"), (10, "w0")]
    asked = defaultdict(Counter)
    for item, text in items:
        asked[item] |= terms(text)
    # The clashing column `score` and others must not matter.
    table = spark.createDataFrame(docs, "doc_id long, text string, score long").repartition(3)
    found = ranked_search.ranked_documents(table, spark.createDataFrame(items, "item_id long, text string"), k=5)
    assert sorted(map(tuple, found.collect())) == plain_ranks([d[:2] for d in docs], asked, 5)


def test_search_of_empty_tables_finds_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a word")], none.schema)
    for docs, items in ((none, some), (some, none), (none, none)):
        assert ranked_search.ranked_documents(docs, items).collect() == []


def clustered_vectors() -> np.ndarray:
    """Random directions, a third of them crowded around one, with exact copies and other lengths."""
    x = np.random.default_rng(4).standard_normal((6000, 24))
    x[::3] = x[0] + 0.3 * x[::3]
    x[100:140] = x[7]
    return (x * np.linspace(0.5, 2, len(x))[:, None]).astype(np.float32).astype(np.float64)


def test_nearest_vectors_are_mostly_found(spark):
    x = clustered_vectors()
    rows = [(n, row.tolist()) for n, row in enumerate(x)]
    odd = [(6000, None), (6020, [0.0] * 24), (6040, [math.nan] * 24), (6060, [1.0, None]), (6080, [1.0, 2.0]), (6081, [3.0, 1.0]), (5, rows[5][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("node", F.lit(1))
    found = defaultdict(list)
    for row in pivot_index.nearest_vectors(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.rank, row.vec_id, row.score))
    assert set(found) == {*range(0, 6000, 20), 6080} and [r[1] for r in found[6080]] == [6081]
    hits = 0
    for query in range(0, 6000, 20):
        score = (x * x[query]).sum(axis=1)
        others = np.delete(np.arange(len(x)), query)
        best = others[np.lexsort((others, -score[others]))][:20]
        ranks, ids, scores = zip(*found[query])
        assert ranks == tuple(range(1, 21)) and query not in ids
        assert np.allclose(scores, score[list(ids)], rtol=1e-12) and list(scores) == sorted(scores, reverse=True)
        hits += len(set(best.tolist()) & set(ids))
    assert hits >= 0.95 * 20 * 300


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    found = pivot_index.nearest_vectors(few, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in sorted(found, key=lambda r: r["rank"])] == [(0, 1, 1, 1.0), (0, 2, 2, 0.0)]
    assert pivot_index.nearest_vectors(few.limit(0), F.col("vec_id") == 0).collect() == []


def faults(rows: list[tuple]) -> list[str]:
    seen, found = set(), []
    for _, role, text in rows:
        said = re.sub(r"[\x20\x09-\x0D]+\Z", "", text or "")
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest_edits(rows: list[tuple]) -> tuple[int, str, str]:
    """Try every way to edit a short chat."""
    best = None
    for edits in itertools.product(["D", "K", "u", "a", "IK", "Iu", "Ia"], repeat=len(rows)):
        for tail in ("", "I", "II"):
            cost, initials, chat = 5 * len(tail), "", []
            for edit, fault, (_, role, text) in zip(edits, faults(rows), rows):
                if edit == "D":
                    cost, initials = cost + 2, initials + "D"
                    continue
                if fault in ("blank", "duplicate"):
                    break
                if edit[0] == "I":
                    chat.append((None, ""))
                new = {"K": role, "u": "user", "a": "assistant"}[edit[-1]]
                cost += 5 * (edit[0] == "I") + (edit[-1] != "K") + 5 * (fault == "truncated")
                initials += edit.replace("u", "R").replace("a", "R")
                chat.append((new, text))
            else:
                chat += [(None, "")] * len(tail)
                turns = len(chat) - (len(chat) % 2)
                wanted = ["system"] * (len(chat) % 2) + ["user", "assistant"] * (turns // 2)
                if len(chat) == 1 or any(role not in (None, want) for (role, _), want in zip(chat, wanted)):
                    continue
                text = "\n".join(f"{want}:{said}" for want, (_, said) in zip(wanted, chat))
                best = min(best or (math.inf,), (cost, initials + "I" * len(tail), text))
    return best


def test_repairs_equal_trying_every_edit(spark):
    """Made-up chats with all kinds of faults."""
    rng = random.Random(8)
    chats = {}
    for chat in range(150):
        rows = []
        for turn in range(rng.randint(1, 5)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool"])
            rows.append((3 * turn + rng.randrange(3), role, rng.choice(["", " \n", f"{turn} ends here.", f"{turn} breaks off", "Same!"])))
        chats[chat] = rows
    table = spark.createDataFrame([(chat, *row, "extra") for chat, rows in chats.items() for row in rows], "conv_id long, turn long, role string, text string, k1 string")
    every = spark.range(151).withColumnRenamed("id", "conv_id")
    found = {row.conv_id: row for row in chat_repair.repair_summary(table, every).collect()}
    assert len(found) == 151 and tuple(found[150])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    for chat, rows in chats.items():
        row, counts, numbers = found[chat], Counter(faults(rows)), [r[0] for r in rows]
        cost, audit, text = cheapest_edits(rows)
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())
        assert (row.blank, row.duplicate, row.truncated) == (counts["blank"], counts["duplicate"], counts["truncated"])
        assert row.gaps == numbers[-1] - numbers[0] + 1 - len(numbers)
        pairs = {(a[1][0] + b[1][0]) for a, b in zip(rows, rows[1:])}
        assert (row.illegal > 0) == bool(pairs - {"su", "ua", "au"})


def test_long_chats_are_repaired_alike_in_one_piece_or_many(spark):
    rng = random.Random(9)
    said = [f"{n}{rng.choice(['.', '.', '.', ''])}" for n in range(900)]
    rows = [(chat, n, rng.choice(["user", "assistant"]), text) for chat in (None, 1) for n, text in enumerate(said)] + [(1, None, None, None)] * 3
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = sorted(map(str, chat_repair.repair_summary(table, table).collect()))
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "37")
    try:
        assert sorted(map(str, chat_repair.repair_summary(table, table).collect())) == whole
    finally:
        spark.conf.set(setting, before)


def test_no_chats(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_repair.repair_summary(none, none).collect() == []
