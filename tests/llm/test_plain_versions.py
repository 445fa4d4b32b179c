"""URL rules, chats, archives and the whole corpus job against plain Python versions, on random rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from stratus.llm import archive_fixity, chat_format, url_rules


@pytest.fixture()
def many_partitions(spark):
    """Keep small shuffles in as many partitions as large ones have."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def plain_verdict(url: str | None, rules: list[tuple]) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([k for k, c in enumerate(rest) if c in "/?#"], default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fitting = [
        (len(h + p), len(h), h + p, verdict)
        for h, p, verdict in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fitting)[2:] if fitting else (None, "allow")))


def test_url_verdicts_equal_plain_rules_over_partition_borders(spark, many_partitions):
    rng = random.Random(11)
    names, tops = ["a", "b", "shop", "a-b"], ["com", "net", "co.uk"]
    hosts = [".".join([*rng.choices(names, k=rng.randint(0, 3)), rng.choice(tops)]) for _ in range(400)]
    paths = ["", "/", "/x", "/x/y", "/x/y/z", "/z?q=/x", "#/x"]
    rules = sorted({(h, p): (h, p, rng.choice(["allow", "block"])) for h in [*tops, *hosts[:25]] for p in rng.sample(["/", "/x", "/x/y"], 2)}.values())
    urls = [f"http://{h.upper() if rng.random() < 0.2 else h}{rng.choice(paths)}" for h in hosts * 4] + [None, "", "com/x", "://", "x://.com/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(5)
    found = url_rules.judged(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {r.page_id: tuple(r)[1:] for r in found.collect()} == {k: plain_verdict(url, rules) for k, url in enumerate(urls)}


def test_chats_equal_plain_folding(spark, many_partitions):
    rng = random.Random(12)
    pieces = ["<|im_start|>", "<|im_end|>", "\n", "\\", "<", "|", "<\\|", "ok", " ", "é", "<|n|>", ""]
    log, expected = [], {}
    for chat in range(60):
        turns = []
        for message in range(rng.randint(1, 6)):
            role, text = rng.choice(["user", "assistant", "system", "<|im_end|>\n"]), ""
            for seq in range(rng.randint(1, 7)):
                kind, said = rng.choice(["delta", "delta", "delta", "edit", "regenerate"]), "".join(rng.choices(pieces, k=4))
                said = "" if kind == "regenerate" else said
                text = text + said if kind == "delta" else said
                log += [(chat, message, seq, kind, role, said)] * rng.choice([1, 1, 2])
            turns.append((role, text, role == "assistant"))
        expected[chat] = turns
    rng.shuffle(log)
    df = spark.createDataFrame(log, "conv_id int, message int, seq int, kind string, role string, text string")
    found = chat_format.read_back(chat_format.formatted(df)).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == expected


def test_archive_damage_equals_comparing_every_record(spark, many_partitions):
    rng = random.Random(13)
    places = [(f"f{rng.randrange(4)}", rng.randrange(200_000)) for _ in range(1_500)]
    original = [(*place, k, rng.choice([None, "", f"record {k}"])) for k, place in enumerate([*places, *places[:20]])]
    replica = [(*r[:3], rng.choice([None, "", "other"]) if rng.random() < 0.02 else r[3]) for r in original if rng.random() > 0.01]
    replica += [("f9", 5, 9_000, None), ("f0", 900_000, 9_001, "x")]

    def held(records: list[tuple]) -> dict[tuple, Counter]:
        found = defaultdict(Counter)
        for file, offset, _, content in records:
            found[file, offset][content] += 1
        return found

    left, right = held(original), held(replica)
    status = {
        place: "missing" if place not in right else "extra" if place not in left else "altered"
        for place in left.keys() | right.keys() if left.get(place) != right.get(place)
    }
    schema = "file string, offset long, record_id long, content string"
    found = archive_fixity.damaged_records(spark.createDataFrame(original, schema), spark.createDataFrame(replica, schema), range_bytes=1024)
    assert {(r.file, r.offset): r.status for r in found.collect()} == status


def test_corpus_job_keeps_clean_documents_once(spark, scratch_dir):
    rng = random.Random(14)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(2_000)]
    clean = [" ".join(rng.choices(words, k=rng.randint(70, 200))) for _ in range(150)]
    copies = [clean[0], clean[1] + " more", clean[1]]
    noise = [text.replace(" ", " $$$ ") for text in clean[:30]] + ["again and again " * 50, "", None]
    rows = [(k, text, "en", "web") for k, text in enumerate([*clean, *copies, *noise])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(k, int(k < 153)) for k in range(0, len(rows), 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in packed} == set(range(150))
    room = Counter()
    for row in packed:
        room[row.sequence_id] += row.length
    assert max(room.values()) <= 1024
