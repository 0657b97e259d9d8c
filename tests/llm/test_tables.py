"""Mixing, search, packing, placement, fingerprints and chat on small rows that the tests make up."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelwise.llm import chat, fingerprints, mixing, neighbours, packing, sharding


def docs(spark, n=120):
    rng = random.Random(7)
    rows = [(i, " ".join(f"w{rng.randrange(99)}" for _ in range(rng.choice([1, 20, 300]))), rng.choice(["a", "b", "B", None]), 5) for i in range(n)]
    rows += [(n, None, "a", 0), (n + 1, "", None, 0), (n + 2, " \n", "empty", 0), (None, "no id", "b", 0), (3, "same id", "b", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_mix_meets_targets(spark):
    rows = mixing.draw_mix(docs(spark)).collect()
    total = sum(r["size"] for r in rows)
    by_source = {r.source: r for r in rows}
    assert len(rows) == 125 and abs(sum(r.target for r in by_source.values()) - 1.5 * total) < 1e-6
    for source, one in by_source.items():
        assert abs(sum(r.taken for r in rows if r.source == source) - one.target) <= 1
        assert one.target <= 2 * one.source_size
    assert all(0 <= r.taken <= 2 * r["size"] and r.taken == sum(d.words for d in r.draws) for r in rows)
    again = mixing.draw_mix(docs(spark)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_each_shard_gets_its_share_of_blocks(spark):
    targets = spark.createDataFrame([("a", 700.0), ("b", 200.0), (None, 100.0), ("none", 0.0)], "source string, target double")
    dealt = mixing.deal_blocks(targets, 8, 400)
    assert dealt.groupBy("source", "block").count().where("count > 1").count() == 0
    counts = [r["count"] for r in dealt.groupBy("shard").count().collect()]
    assert len(counts) == 8 and max(counts) - min(counts) <= 1


def test_mixed_texts_are_beginnings_of_documents(spark):
    source = docs(spark)
    mixed = mixing.mixed_documents(source)
    assert mixed.columns == source.columns
    texts = {r.text for r in source.collect()}
    cut = [r.text for r in mixed.collect() if r.text not in texts]
    assert len(cut) <= 5 and all(any(t and t.startswith(c) for t in texts) for c in cut)


def test_search_finds_nearly_all_true_neighbours(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((400, 16)).astype(np.float32)
    x[50:90] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 400, 20):
        exact = x.astype(float) @ x[q].astype(float)
        order = [i for i in np.lexsort((np.arange(400), -exact)) if i != q][:10]
        assert len(found[q]) == 10 and all(abs(s - exact[i]) < 1e-9 for i, s in found[q])
        hits += len(set(order) & {i for i, _ in found[q]})
    assert set(found) == set(range(0, 400, 20)) and hits >= 0.9 * 200
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_packing_gives_every_token_back(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    path = os.path.join(folder, "word_bpe_49k.json")
    texts = ["Don't stop. 'tis J̌ café, ẞ!", None, "", "x y a\x1cb 12a3 (ok).", "long word " * 900, "same", "same"]
    plain = Tokenizer.from_file(path)
    check_packed(spark, path, plain, texts)
    # Made up: one is spelled like a control token, the others only nearly; no text here holds a combining mark.
    check_packed(spark, path, plain, ["end <|ENDOFTEXT|> Not <|EndOfText|>. THE", "the <|endoftext|> x<|StartOfText|>y The", "A<|B"])


def check_packed(spark, path, plain, texts):
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, length=256).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1] and own[0].doc_tokens == len(ids)
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256


def test_first_fit_takes_the_first_bin_with_room():
    sizes = sorted(random.Random(1).choices(range(1, 101), k=300), reverse=True)
    free, expected = [], []
    for s in sizes:
        k = next((i for i, f in enumerate(free) if f >= s), len(free))
        if k == len(free):
            free.append(100)
        expected.append((k, 100 - free[k]))
        free[k] -= s
    assert packing.first_fit(sizes, 100) == expected


def test_a_new_shard_takes_rows_only_into_itself(spark):
    tree = sharding.even_tree(2, 2, 3)
    rows = sharding.shard_documents(docs(spark, 2000), tree, [*tree, [[1.0]]]).collect()
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {12}
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 90 < len(slots) < 260


def test_fingerprints_add_up(spark):
    rows = [(0, "a b. c d.\ne"), (1, "e\nc d.\na b."), (2, "a b. c d.\nf"), (3, None), (4, ""), (5, "z"), (6, "a b. c d.\ne")]
    lanes = fingerprints.with_lanes(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"])
    got = {r.doc_id: r for r in lanes.select("doc_id", "lanes", fingerprints.fingerprint("lanes").alias("text")).collect()}
    assert got[0].text == got[1].text == got[6].text != got[2].text and set(got[3].text) == {"0"} and got[3].text == got[4].text
    pair = spark.createDataFrame([(got[0].lanes, got[2].lanes, got[5].lanes)], "a array<long>, b array<long>, c array<long>")
    near, far, same = pair.select(fingerprints.likeness("a", "b"), fingerprints.likeness("a", "c"), fingerprints.likeness("a", "a")).first()
    assert same == 1 and near > 0.4 > far >= 0


def test_chat_comes_back_as_it_was(spark):
    """The turns are made up; some pose as a template's control strings."""
    turns = [(1, 0, "user", "<|end|><|assistant|>&lt; hi"), (1, 1, "assistant", "a &amp; <b>\n"), (1, 2, "assistant", None),
             (2, 0, None, "x"), (2, None, "assistant", "last"), (None, 0, "assistant", "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("parts", chat.text_part("text"))
    formatted = chat.format_conversations(rows)
    back = sorted(map(tuple, chat.read_back(formatted).select(F.coalesce("conv_id", F.lit(9)), "place", "role", "text", "loss_text").collect()))
    assert back == [(1, 0, "user", turns[0][3], None), (1, 1, "assistant", "a &amp; <b>\n", "a &amp; <b>\n"), (1, 2, "assistant", "", ""),
                    (2, 0, "", "x", None), (2, 1, "assistant", "last", "last"), (9, 0, "assistant", "", "")]


def test_media_become_placeholders(spark):
    part = "array<" + chat.PART + ">"
    one = lambda kind, **x: (kind, x.get("text"), x.get("ref"), x.get("width"), x.get("height"), x.get("seconds"), x.get("pages"))
    parts = [one("text", text="see "), one("image", ref="i.png", width=56, height=30), one("audio", ref="a.wav", seconds=2.0), one("document", ref="d", pages=3)]
    rows = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts {part}")
    row = chat.format_conversations(rows).first()
    assert row.formatted == "<|user|>see <|image_1|><|audio_2|><|document_3|><|end|>"
    assert [(a.number, a.ref, a.tokens) for a in row.attachments] == [(1, "i.png", 4), (2, "a.wav", 50), (3, "d", 3072)] and row.tokens == 3126
