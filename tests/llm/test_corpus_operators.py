"""Every corpus operator against a plain version of itself, on small texts with odd rows among them.

All texts, chat turns and credentials here are made up for the tests.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from panelforge.llm import benchmarks, chat, jaccard, meeting, pieces, quality, secrets, shards, substrings, suffixes, toxicity
from panelforge.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Extra columns carry names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slice int, row string, hash int, score double, shard int"


def table(spark, texts, ids=None):
    ids = ids or range(len(texts))
    rows = [(i, t, None if k % 5 == 0 else "en", f"s{k % 3}", None, 1, "x", 2, 0.5, 3) for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, base = prose(60), prose(150)
    near = [" ".join("new" if k == j else w for k, w in enumerate(base.split())) for j in (10, 60, 120)]
    return [
        prose(80), f"{prose(30)}\n{passage} {prose(20)}", f"{passage}\t{prose(50)}", base, *near, base, base.upper(),
        None, "", " \n\t ", "word", "two words", "same " * 400, prose(20_000), f"{passage} x {passage}", prose(34), prose(35),
    ]


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    """Slices and buckets so small that even these texts spread over several."""
    monkeypatch.setattr(meeting, "SLICE_BYTES", 20_000)
    monkeypatch.setattr(meeting, "BUCKET_BYTES", 40_000)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_repeated_passages(spark, texts):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = []
    for k, w in enumerate(words):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected.append((k, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert rows(substrings.remove_repeats(table(spark, texts)), "doc_id", "n_words", "n_removed", "text") == sorted(expected, key=repr)


def test_earlier_bytes(spark, texts):
    seen, expected = set(), []
    for k, t in enumerate(texts):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected.append((k, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept))
    got = [(a, b, c, d, bytes(e)) for a, b, c, d, e in rows(suffixes.remove_earlier(table(spark, texts)), "doc_id", "n_bytes", "n_removed", "n_spans", "data")]
    assert sorted(got) == expected


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similar_groups(spark, texts, size, percent, monkeypatch):
    monkeypatch.setattr(jaccard, "TREE_BYTES", 2_000)  # families are split as well
    sets = []
    for t in texts:
        w = WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((group[a], group[b]))
                group = [x if g == y else g for g in group]
    expected = sorted(((k, len(s), group[k]) for k, s in enumerate(sets)), key=repr)
    assert rows(jaccard.similar_groups(table(spark, texts), size, percent), "doc_id", "n_shingles", "component_id") == expected


def test_one_of_each_group_stays(spark, texts):
    docs = table(spark, [*texts, "alone", "alone"], [*range(len(texts)), 100, 100])
    kept = jaccard.keep_one_of_each(docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns
    assert ids.count(100) == 1 and len(set(ids) & {3, 4, 5, 6, 7}) == 1 and {9, 10, 11} <= set(ids)


def test_components(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, 101), (102, 101), (7, 7), (200, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(1, 41), 1), 100: 100, 101: 100, 102: 100, 200: 200}


def test_quality(spark, texts):
    docs = table(spark, [*texts, "a # b\na # b\n\n\nc"])
    got = {r["doc_id"]: r for r in quality.judge_quality(docs).collect()}
    last = got[len(texts)]
    assert (last["n_words"], last["word_chars"], last["n_symbols"], last["n_dup_lines"]) == (7, 7, 2, 1)
    assert got[14]["n_repeat_words"] == 400 and got[14]["base_failed"] and not got[14]["kept"]
    assert got[9]["base_failed"] and got[0]["kept"]


def test_short_texts_are_judged_by_their_words(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=8))
    vocabulary, weights = [word() for _ in range(3000)], [1 / (k + 10) for k in range(3000)]
    running = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    short = [running(n) for n in (25, 45, 60, 80, 99)]
    junk = [" ".join(word() for _ in range(n)) for n in (45, 60, 80, 99)]
    docs = table(spark, [running(20_000), running(20_000), *short, *junk])
    kept = [r["kept"] for r in quality.judge_quality(docs).orderBy("doc_id").collect()]
    assert kept == [True] * 7 + [False] * 4


def test_divergence_is_a_distance():
    reference = np.array([0.5, 0.5, 0.0])
    assert np.allclose(quality.jensen_shannon(np.array([[3, 3, 0], [0, 0, 4], [0, 0, 0]]), reference), [0, 1, 1])


def test_leaks_in_another_order(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    moved = "Seven, eight nine ten eleven twelve! and then: one two three four five six."
    docs = table(spark, [f"x {item} y", moved, "one two three four five and no more", None, "", "z " * 5000])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (7, item)], "item_id long, text string")
    assert rows(benchmarks.find_leaks(docs, benchmark), "doc_id", "item_id", "n_tiles") == [(0, 7, 1), (0, 7, 1), (1, 7, 2), (1, 7, 2)]
    clean = benchmarks.drop_leaks(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r["doc_id"] for r in clean.collect()) == [2, 3, 4, 5]


def test_leaks_of_short_items_and_without_spaces(spark):
    docs = table(spark, ["前文。日本の首都は東京です。後文", "A blue, zebra!", "zebra blue", "東京は日本"])
    benchmark = spark.createDataFrame([(1, "日本の首都は東京です"), (2, "Blue zebra"), (3, "首都")], "item_id long, text string")
    assert rows(benchmarks.find_leaks(docs, benchmark), "doc_id", "item_id", "coverage") == [(0, 1, 1.0), (0, 3, 1.0), (1, 2, 1.0)]
    assert sorted(r["doc_id"] for r in benchmarks.drop_leaks(docs, benchmark).collect()) == [2, 3]


def test_tiling_marks_nothing_twice():
    doc, item = (np.array([ord(c) for c in s], np.uint64) for s in ("abcdefabcdef", "abcdefxabcde"))
    tiles = benchmarks.tile(doc, item)
    assert tiles == [(0, 0, 6), (6, 7, 5)]


def test_pieces_equal_the_library(spark, texts):
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(3)
    parts = [" ", "  ", "▁", "a", "the", "ing", "\n", "é", "中", "🙂", "<s>", "\0", "ﬁ", "==", "12", "<0x0A>"]
    odd = texts[:-5] + ["".join(rng.choices(parts, k=12)) for _ in range(500)]
    got = {r["doc_id"]: r["c"] for r in table(spark, odd).select("doc_id", pieces.encode_and_decode(F.col("text"), model).alias("c")).collect()}
    for k, text in enumerate(odd):
        ids = library.encode(text or "")
        assert (got[k]["ids"], got[k]["decoded"]) == (ids, library.decode(ids))


def test_secrets_by_owner(spark):
    live, copied = "Zx9" + "aB3d" * 6, "Qw8" + "eR5t" * 6  # made-up tokens
    docs = table(spark, [f"é password = hunter2hunter2 {live}", copied, copied, f"token: short AKIA{'A1' * 8} {'0f' * 16}", None, ""])
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in secrets.find_secrets(docs).collect()}
    assert got == {0: [("assign", 2, 27), ("opaque", 28, 55)], 1: [], 2: [], 3: [("access", 13, 33), ("hex", 34, 66)], 4: [], 5: []}
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs).collect()}
    assert clean[0] == "é [assign] [opaque]" and clean[1] == copied and clean[4] is None and clean[5] == ""


def test_secrets_with_a_late_digit_or_capital(spark):
    late = "x" * 150 + "Q7"  # a made-up token
    docs = table(spark, [f"key {late} end", "x" * 100_000])
    assert [r["text"] for r in secrets.redact_secrets(docs).orderBy("doc_id").collect()] == ["key [opaque] end", "x" * 100_000]


def plain_secrets(text):
    """The sure secrets of a text, as ``(start, kind, end)``."""
    found = [(m.start(), k, m.end()) for k, p in enumerate([secrets.ASSIGN, secrets.ACCESS, secrets.HEX]) for m in re.finditer(p, text) if k or len(m[2]) >= 8]
    return sorted(found)


def test_secrets_against_plain_patterns(spark):
    rng = random.Random(8)
    parts = ["password", "API_KEY", "=", ": ", '"', " ", "é", "🙂", "\n", "AKIA", "A1B2C3D4E5F6", "0123456789abcdef" * 2, "deadbeef", "hunter2", "x."]  # made-up
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(300)] + [" ".join("%032x" % k for k in range(5_000))]
    docs = table(spark, texts)
    got = {r["doc_id"]: [(s["start"], s["rank"], s["end"]) for s in r["secrets"] if s["kind"] != "opaque"] for r in secrets.find_secrets(docs).collect()}
    assert got == {k: plain_secrets(t) for k, t in enumerate(texts)}
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs).collect()}
    assert clean[300] == " ".join(["[hex]"] * 5_000)
    for k, text in enumerate(texts):
        out, at = "", 0
        if "[opaque]" in clean[k]:
            continue
        for start, kind, end in plain_secrets(text):
            if start >= at:
                out += text[at:start] + f"[{secrets.KINDS[kind]}]"
            at = max(at, end)
        assert clean[k] == out + text[at:]


def test_chat_takes_the_best_branch(spark):
    control = "</s>[INST] <&|end|> <|end|> [/INST]"
    messages = [
        (1, 1, None, "user", "hi", None), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", control, 0.9),
        (1, 4, 3, "user", None, 0.9), (2, 1, None, None, "alone", 1.0), (None, 5, 99, "assistant", "no parent", 1.0),
    ]
    df = spark.createDataFrame(messages, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    both = chat.format_replies(df, branches=2).withColumn("turns", chat.read_turns(F.col("formatted"))).collect()
    got = {(r["conv_id"], r["branch"]): [tuple(t) for t in r["turns"]] for r in both}
    assert got == {
        (1, 1): [("user", "hi"), ("assistant", control), ("user", "")], (1, 2): [("user", "hi"), ("assistant", "bad")],
        (2, 1): [("", "alone")], (None, 1): [("assistant", "no parent")],
    }
    assert chat.format_replies(df.limit(0)).count() == 0


def test_shards(spark, texts):
    docs = table(spark, [*texts, *"abc" * 300], [None, *range(len(texts) + 899)])
    got = shards.assign_shards(docs, [1, 1, 2, 0]).collect()
    by_shard = Counter(r["shard"] for r in got)
    assert set(by_shard) == {0, 1, 2} and by_shard[2] > 1.5 * by_shard[0]
    assert all(r["grown_shard"] in (r["shard"], 4) for r in got)
    for shard, n in by_shard.items():
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(n))


def test_toxicity_on_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = toxicity.score_documents(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    bad, good = got[got["toxic"] == 1]["score"], got[got["toxic"] == 0]["score"]
    assert (bad >= 0.5).mean() > 0.9 and (good >= 0.5).mean() < 0.02


def test_toxicity_learns_terms_from_all_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE", 20)
    texts = [f"plain words number{k}" + " grumblewort" * (k % 20 == 0) for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 20 == 0)) for k in range(200)], "doc_id long, toxic int")
    terms, _ = toxicity.train(table(spark, texts).select("doc_id", "text"), labels)
    assert "grumblewort " in terms


def test_toxicity_without_labels(spark, texts):
    docs, labels = table(spark, texts), spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == len(texts)


def test_empty_tables(spark):
    docs = table(spark, ["x"]).limit(0)
    benchmark, labels = (spark.createDataFrame([], s) for s in ("item_id long, text string", "doc_id long, toxic int"))
    model = pieces.read_model()
    for result in (
        substrings.remove_repeats(docs), suffixes.remove_earlier(docs), jaccard.similar_groups(docs), jaccard.keep_one_of_each(docs),
        quality.judge_quality(docs), benchmarks.find_leaks(docs, benchmark), benchmarks.drop_leaks(docs, benchmark),
        secrets.find_secrets(docs), secrets.redact_secrets(docs), shards.assign_shards(docs, [1]), toxicity.drop_toxic(docs, labels),
        docs.select(pieces.encode_and_decode(F.col("text"), model)),
    ):
        assert result.count() == 0


def test_label_model_trusts_good_voters():
    rng = np.random.default_rng(5)
    truth = rng.random(5000) < 0.3
    flip = lambda share: truth ^ (rng.random(5000) < share)
    patterns, place, n = np.unique(np.column_stack([flip(0.05), flip(0.1), flip(0.4)]), axis=0, return_inverse=True, return_counts=True)
    posterior = toxicity.label_model(patterns.astype(float), n.astype(float), np.zeros((len(n), 2)))
    assert ((posterior[place.ravel()] > 0.5) == truth).mean() > 0.93
