"""Document operators against plain Python versions, on small texts made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratus.llm import byte_pairs, jaccard_join, language_model, packing, quality_classifier, quality_rules
from stratus.llm.text_blocks import text_blocks

WORD = r"[^\x20\x09-\x0D]+"
ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d", "A  b\nc D", "é ü " * 30, "x" * 30_000, "same line here\n" * 40, "<|endoftext|> it's 5 o'clock"]


def made_up_texts() -> list[str | None]:
    """Random prose with exact copies, near copies and a passage that many texts share."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(900)]
    texts: list[str | None] = [" ".join(rng.choice(words) for _ in range(rng.randint(40, 160))) for _ in range(60)]
    passage = " ".join(rng.choice(words) for _ in range(60))
    texts += [f"{passage} {' '.join(rng.choice(words) for _ in range(n))}" for n in range(4, 34)]
    for text in texts[:20]:
        own = text.split()
        own[rng.randrange(len(own))] = "changed"
        texts += [text, text.upper(), " ".join(own)]
    return texts + ODD_TEXTS


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, f"extra {k}") for k, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3).cache()


def lowered_words(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_jaccard_components_equal_brute_force(docs):
    sets = {}
    for row in docs.collect():
        words = lowered_words(row.text)
        sets[row.doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert found == {k: (len(s), root[k]) for k, s in sets.items()}
    kept = jaccard_join.one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {k for k in sets if root[k] == k}


def test_common_grams_are_counted_in_all_documents(spark):
    quoting = [(f"own{k} a passage that many texts quote",) for k in range(jaccard_join.COMMON)]
    docs = spark.createDataFrame(quoting + [("some other text without any quotation",)], "text string").coalesce(1)
    assert len(jaccard_join.common_grams(docs, 5)) == 3 - 1  # the own word is in one of three


def test_sets_meet_in_the_first_list_that_they_share(spark):
    sets = spark.createDataFrame([(1, [10, 20, 30]), (2, [10, 20, 40]), (3, [20, 30])], "key long, first array<long>")
    lists = jaccard_join.different_lists(sets)
    x, y = (lists.select("gram", F.col("key").alias(c), F.col("before").alias(f"{c}_before")) for c in "xy")
    met = x.join(y, "gram").where("x < y").where(~F.arrays_overlap("x_before", "y_before"))
    assert sorted((r.x, r.y, r.gram) for r in met.collect()) == [(1, 2, 10), (1, 3, 20), (2, 3, 20)]



def test_texts_that_are_not_needed_stay_where_they_are_read(spark, scratch_dir):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    rows.write.parquet(f"{scratch_dir}/documents")
    ids = spark.createDataFrame([(7,), (2500,), (9999,)], "doc_id long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = jaccard_join.texts_of(spark.read.parquet(f"{scratch_dir}/documents"), ids)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.text for r in found.collect()) == ["text 2500", "text 7"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.index("SortMergeJoin") < plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")

def test_one_row_is_kept_of_each_group(spark):
    near, other, third = (" ".join(f"{word}{k}" for k in range(60)) for word in ("near", "other", "third"))
    rows = [(1, near), (1, near), (2, near + " end"), (2, other), (None, third), (None, third), (None, other), (4, ""), (5, None)]
    found = jaccard_join.one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, found.collect())) == Counter([(1, near), (2, other), (None, third), (4, ""), (5, None)])


def test_quality_counts_equal_brute_force(docs):
    for row in quality_rules.judged(docs).join(docs, "doc_id").collect():
        text = row.text or ""
        words = re.findall(WORD, text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + i for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for i in range(3)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row)[1:6] == expected
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_rules_reject_noise_and_keep_prose(spark):
    rng = random.Random(3)
    prose = " ".join("".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(80))
    noise = [prose.replace(" ", "*** "), prose.replace(" ", " | "), prose.upper(), "again and again " * 40, None]
    df = spark.createDataFrame([(k, t) for k, t in enumerate([prose, *noise])], "doc_id long, text string")
    assert [r.doc_id for r in quality_rules.passing(df).collect()] == [0]
    assert quality_rules.passing(df.limit(0)).isEmpty()


def test_classifier_ranks_held_out_texts(spark):
    rng = random.Random(4)
    rows = []
    for k in range(400):
        text = " ".join("".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(rng.randint(20, 90)))
        rows.append((k, text if k % 5 else text.replace(" ", "$$$ ")))
    df = spark.createDataFrame([*rows, (400, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 > 0)) for k in range(200)], "doc_id long, quality int")
    model = quality_classifier.fitted(df, labels)
    scores = {r.doc_id: r.score for r in quality_classifier.scored(df, model).collect()}
    assert 0.6 < model.prior < 0.95
    assert all((scores[k] >= 0.7) == (k % 5 > 0) for k in range(200, 400)) and 0 <= scores[400] <= 1
    kept = quality_classifier.passing(df.withColumn("x", F.lit(1)), model).collect()
    assert {r.doc_id for r in kept} == {k for k, score in scores.items() if score >= 0.7} and kept[0].x == 1


def test_classifier_without_good_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a text"), (2, None)], none.schema)
    for docs, labelled in ((none, []), (none, [(1, 1)]), (some, [(1, 0)]), (some, [(None, 1)])):
        model = quality_classifier.fitted(docs, spark.createDataFrame(labelled, "doc_id long, quality int"))
        assert [r.score for r in quality_classifier.scored(docs, model).collect()] == [0.5] * docs.count()
        assert quality_classifier.passing(docs, model).count() == docs.count()


def test_byte_pairs_equal_the_tokenizers_library():
    rng = random.Random(1)
    parts = ["'", "s", "re", "ll", " ", "  ", "\n", "a", "é", "5", "²", "!", "<|endoftext|>", "中", "aaaa", "\r\n", "'S"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(2_000)] + ODD_TEXTS
    tokenizer = Tokenizer.from_file(byte_pairs.default_tokenizer())
    vocabulary = byte_pairs.Vocabulary.load(byte_pairs.default_tokenizer())
    for block in text_blocks(pa.array(texts)):
        ids, bounds = vocabulary.encode(block)
        for k in range(len(block)):
            own = ids[bounds[k] : bounds[k + 1]]
            assert own.tolist() == tokenizer.encode(texts[block.first + k] or "", add_special_tokens=False).ids
            assert vocabulary.decode(own) == (texts[block.first + k] or "")


def test_byte_pairs_of_any_characters_equal_the_tokenizers_library():
    rng = random.Random(7)
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    known = points[:0x3400] + points[0xA000:0xAC00]
    texts = ["".join(chr(rng.choice(rng.choice([points, known]))) + rng.choice(["", " ", "a"]) for _ in range(12)) for _ in range(4_000)]
    texts += ["a <|endof", "text|> b", "<|endoftext|>" * 3, "<|endoftext|> x " * 40_000]
    tokenizer = Tokenizer.from_file(byte_pairs.default_tokenizer())
    vocabulary = byte_pairs.Vocabulary.load(byte_pairs.default_tokenizer())
    for block in text_blocks(pa.array(texts)):
        ids, bounds = vocabulary.encode(block)
        own = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        expected = tokenizer.encode_batch(texts[block.first : block.first + len(block)], add_special_tokens=False)
        assert own == [e.ids for e in expected]


def test_packing_is_gapless_and_complete(docs):
    tokenizer = Tokenizer.from_file(byte_pairs.default_tokenizer())
    rows = packing.packed(docs).toPandas()
    for _, sequence in rows.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 1024
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 1024) + 1
    by_doc = {k: g.sort_values("piece") for k, g in rows.groupby("doc_id")}
    for doc in docs.collect():
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = by_doc[doc.doc_id]
        assert pieces.length.sum() == len(ids) and set(pieces.length[1:]) <= {1024}
        assert [zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in pieces.itertuples()] == pieces.ids_crc32.tolist()


def fewest(items: list[int], room: int) -> int:
    """The smallest possible number of sequences, by trying everything."""
    best = [len(items)]

    def go(k: int, rooms: list[int]) -> None:
        if len(rooms) >= best[0]:
            return
        if k == len(items):
            best[0] = len(rooms)
            return
        for j in range(len(rooms)):
            if rooms[j] >= items[k]:
                go(k + 1, [*rooms[:j], rooms[j] - items[k], *rooms[j + 1 :]])
        go(k + 1, [*rooms, room - items[k]])

    go(0, [])
    return best[0]


def test_reduction_keeps_the_optimum(monkeypatch):
    rest = lambda groups, room: [(fewest(sorted((x for x, n in groups for _ in range(n)), reverse=True), room), {})] if groups else []
    monkeypatch.setattr(packing, "best_fit", rest)
    rng = random.Random(2)
    for _ in range(300):
        items = [rng.randint(rng.choice([1, 5, 8]), 30) for _ in range(rng.randint(1, 8))]
        assert sum(n for n, _ in packing.packing_plan(Counter(items), 30)) == fewest(sorted(items, reverse=True), 30)


def test_language_model_counts_and_probabilities(spark, docs):
    training = docs.doc_id % 3 != 0
    found = {r.doc_id: r for r in language_model.scored(docs, training).collect()}
    texts = {r.doc_id: [*lowered_words(r.text), None] for r in docs.collect()}
    counts = Counter(w for k, words in texts.items() if k % 3 for w in words)
    draws = counts.total() + len(counts) + 1
    for k, words in texts.items():
        base = sum(np.log10((counts[w] + 1) / draws) for w in words)
        row = found[k]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), counts.total())
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert language_model.scored(docs.limit(0), training).isEmpty()
    none_learned = language_model.scored(docs, docs.doc_id < 0).collect()
    assert all(r.train_tokens == 0 and r.n_known == 0 and np.isfinite(r.score) for r in none_learned)


@pytest.mark.parametrize("most", [0, 40])
def test_rare_training_words_count_whole(docs, monkeypatch, most):
    training, some = docs.doc_id % 3 != 0, language_model.frequent_words
    expected = {r.doc_id: r.score for r in language_model.scored(docs, training).collect()}
    monkeypatch.setattr(language_model, "frequent_words", lambda words: some(words, most))
    found = {r.doc_id: r.score for r in language_model.scored(docs, training).collect()}
    assert found == pytest.approx(expected)


def test_very_common_words_are_known_when_too_many_to_send(spark, monkeypatch):
    some = language_model.frequent_words
    monkeypatch.setattr(language_model, "frequent_words", lambda words: some(words, 1))
    docs = spark.createDataFrame([(1, "a b " * 20_000), (2, "a b c")], "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.scored(docs, docs.doc_id == 1).collect()}
    assert (found[1].n_known, found[2].n_known) == (40_001, 3)
    assert found[2].base_score == pytest.approx(np.log10([20_001, 20_001, 1, 2]).sum() - 4 * np.log10(40_001 + 3 + 1))


def test_word_probability_sums_over_all_segmentations():
    vocabulary = byte_pairs.Vocabulary.load(byte_pairs.default_tokenizer())
    model = language_model.PieceModel.untrained(vocabulary)
    model = model.learned(np.random.default_rng(0).random(len(model.hashes)))
    words = [b" hello", b" a", " été".encode(), b" " + b"x" * 40]
    data = np.frombuffer(b"".join(words), np.uint8)
    scores, expected = model.word_scores(data, np.array([len(w) for w in words]), np.ones(len(words)))
    for word, score in zip(words, scores):
        pieces = model.pieces(np.frombuffer(word, np.uint8), np.array([len(word)]))
        ways = [1.0] + [0.0] * len(word)
        for end in range(1, len(word) + 1):
            ways[end] = sum(ways[end - n] * np.exp(model.log_p[pieces[n - 1, end - n]]) for n in range(1, min(16, end) + 1))
        assert score == pytest.approx(np.log(ways[-1]))
    assert len(words) <= expected.sum() <= len(data)


def test_short_words_score_like_long_ones(monkeypatch):
    model = language_model.PieceModel.untrained(byte_pairs.Vocabulary.load(byte_pairs.default_tokenizer()))
    model = model.learned(np.random.default_rng(0).random(len(model.hashes)))
    words = [b" a", b" hello", b" segmentation", b" " + b"x" * 15, b" " + b"y" * 16]
    data, lengths = np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words])
    scores, expected = model.word_scores(data, lengths, np.arange(1.0, 6.0))
    monkeypatch.setattr(language_model, "SHORT_WORD", 0)
    in_logs, expected_in_logs = model.word_scores(data, lengths, np.arange(1.0, 6.0))
    assert scores == pytest.approx(in_logs) and expected == pytest.approx(expected_in_logs)
