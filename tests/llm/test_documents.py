"""Operators on single documents, on small texts made up for the tests."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer.llm import decontamination, fingerprints, mixing, personal_data, preferences, secrets, toxicity

DOCS = "doc_id long, text string, source string"


def test_personal_data_matches_plain_expressions():
    kinds = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    random = np.random.default_rng(1)
    pieces = ["a@b.c", "@", "x.y@", "+1 (235) 555-3833", "4690149265297988", "1.2.3.4", "999.1.1.1", ".", "7", " ", "-", "é", "+", "a-b.org"]
    for _ in range(3000):  # made-up strings, most of them broken finds
        text = "".join(random.choice(pieces, 8))
        expected = [(k, m.start(), m.end()) for k, p in kinds.items() for m in re.finditer(p, text) if _passes(k, m[0])]
        assert [f for f in personal_data.find_personal_data(text) if f[0] in kinds] == expected, text


def _passes(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(digits[::-1])]
    return {
        "email": True,
        "ip": kind != "ip" or all(int(p) < 256 for p in found.split(".")),
        "card": 16 <= len(digits) <= 19 and sum(v - 9 * (v > 9) for v in doubled) % 10 == 0,
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def test_masking_and_added_kinds(spark):
    # Made-up personal data.
    texts = ["Ask jo@site.org or account: 12345678.", "At 12 Long Hill Road today", None, "", "clean text"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in rows.select(personal_data.mask_personal_data(F.col("text"))).collect()] == [
        "Ask [EMAIL] or account: [ACCOUNT].", "At [ADDRESS] today", None, "", "clean text",
    ]
    assert [len(r[0]) for r in rows.select(personal_data.personal_data(F.col("text"))).collect()] == [2, 1, 0, 0, 0]


def test_very_many_secrets_in_a_text(spark):
    """Made-up checksums, enough for many blocks, with some that are too short between them."""
    words = [f"{n:032x}" if n % 5 else f"é{n:031x}" for n in range(20_000)]
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    found = spark.createDataFrame([(" ".join(words),)], "text string").select(secrets.find_secrets(F.col("text")).alias("finds")).first().finds
    assert [(f.start, f.end) for f in found] == [(s, s + 32) for n, s in enumerate(starts[:-1]) if n % 5]


def test_secrets_are_judged_by_their_owners(spark):
    # Made-up credentials: one that three owners have, and one of a single owner.
    rows = [(i, 'é password = "copied-from-manual"', f"s{i}") for i in range(3)]
    rows += [(3, "token:own-secret-1 Api_Key=short", "s0"), (4, None, None), (4, None, None)]
    found = sorted(map(tuple, secrets.scan_secrets(spark.createDataFrame(rows, DOCS)).select("doc_id", "n_live", "n_examples", "finds.start", "finds.end").collect()), key=str)
    assert found == [(0, 0, 1, [2], [32]), (1, 0, 1, [2], [32]), (2, 0, 1, [2], [32]), (3, 1, 0, [0], [18]), (4, 0, 0, [], []), (4, 0, 0, [], [])]


def test_fingerprints_follow_order_and_edits(spark):
    words = [f"w{i}" for i in range(200)]
    swapped = words[100:] + words[:100]
    texts = [" ".join(words), " ".join(words[:190]) + " and more", " ".join(w[::-1] for w in swapped), "", None, "one", "same " * 5000]
    prints = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(fingerprints.fingerprint(F.col("t"))).collect()]
    assert [len(p) for p in prints] == [32, 32, 32, 0, 0, 32, 32]
    alike = lambda a, b: spark.createDataFrame([(a, b)], "a array<int>, b array<int>").select(fingerprints.likeness(F.col("a"), F.col("b"))).first()[0]
    assert alike(prints[0], prints[0]) == 1 and alike(prints[3], prints[4]) == 1 and alike(prints[3], prints[5]) == 0
    assert alike(prints[0], prints[1]) > 0.6 > 0.1 > alike(prints[0], prints[2])


def test_fingerprints_of_texts_that_repeat_a_few_words(spark):
    texts = [(f"a{i} b{i} c{i} d{i} " * 60, f"a{i} b{i} c{i} d{i} " * 40 + " ".join(f"new{i}-{n}" for n in range(80))) for i in range(20)]
    both = spark.createDataFrame(texts, "text string, edited string").select(*(fingerprints.fingerprint(F.col(c)).alias(c) for c in ("text", "edited")))
    alike = [r[0] for r in both.select(fingerprints.likeness(F.col("text"), F.col("edited"))).collect()]
    assert sum(alike) / len(alike) > 0.2


def test_benchmark_items_in_long_texts(spark):
    """All items that a plain comparison finds, among them short, cut and slightly changed ones."""
    random = np.random.default_rng(2)
    some = lambda n: list(random.choice([f"w{i}" for i in range(60 if n > 1000 else 5000)], n))
    items = {i: some(n) for i, n in enumerate((1, 3, 4, 5, 8, 20, 60, 200))}
    texts = [some(4000), *(some(400) + items[i][: max(1, len(items[i]) * 9 // 10)] + some(90) for i in items), some(300) + items[1] + items[7] + items[2], ["w1"], []]
    changed = some(50) + items[6][:30] + ["other"] + items[6][31:]
    texts = [" ".join(t).upper() for t in [*texts, changed]] + [None]

    def contains(text: str | None, item: list[str]) -> bool:
        runs = lambda words, n: {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
        size = min(5, len(item))
        own = runs(item, size)
        return len(own & runs((text or "").lower().split(), size)) >= 0.8 * len(own)

    expected = [[i for i, item in items.items() if contains(text, item)] for text in texts]
    rows = [*((i, " ".join(item)) for i, item in items.items()), (None, "a b c d e f"), (98, None), (99, " ")]
    benchmark = spark.createDataFrame(rows, "item_id int, text string")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")
    found = docs.select("n", decontamination.benchmark_items(spark, F.col("text"), benchmark).alias("items")).orderBy("n").collect()
    assert [r["items"] for r in found] == expected and sum(map(len, expected)) >= 8
    none = docs.select(decontamination.benchmark_items(spark, F.col("text"), benchmark.limit(0)))
    assert {tuple(r[0]) for r in none.collect()} == {()}


def test_toxicity_tells_held_out_documents(spark):
    random = np.random.default_rng(3)
    plain, bad = [f"plain{i}" for i in range(400)], ["dreadful", "rotten", "vile"]  # made-up toxic words
    toxic = (np.arange(600) % 5 == 0).astype(int).tolist()
    rows = [(i, " ".join([*random.choice(plain, 30), *random.choice(bad, 2 * t)]), "s") for i, t in enumerate(toxic)]
    docs = spark.createDataFrame([*rows, (600, None, None), (601, "", "s"), (None, "vile", "s")], DOCS).withColumn("toxic", F.lit("clashes"))
    labels = spark.createDataFrame([*enumerate(toxic[:400]), (600, 0), (601, None), (None, 1)], "doc_id long, toxic int").withColumn("features", F.lit(1))
    model = toxicity.train_toxicity(docs, labels)
    found = {r[0]: r[1] for r in docs.select("doc_id", toxicity.expected_severity(spark, F.col("text"), model)).collect()}
    assert np.mean([(found[i] >= toxicity.TOXIC_FROM) == toxic[i] for i in range(400, 600)]) > 0.98
    assert found[600] == found[601] < toxicity.TOXIC_FROM
    assert np.all(np.diff(model.thresholds) >= 0)
    assert toxicity.train_toxicity(docs, labels.limit(0)).expected(b"vile") < 1e-9
    assert toxicity.train_toxicity(docs.limit(0), labels).expected(b"vile") < 1e-9


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), f"s{i % 4}") for i in range(400)] + [(400, None, None), (401, "a b", None), (401, "a b", None), (402, "", "s0")]
    found = mixing.mix_sources(spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("clashes"))).toPandas()
    assert len(found) == len(rows) and (found.taken <= 2 * found["size"]).all()
    by_source = found.fillna({"source": "-"}).groupby("source")
    assert (by_source.taken.sum() - by_source.target.first()).abs().max() <= 0.5
    assert by_source.taken.sum().sum() == pytest.approx(1.5 * found["size"].sum(), abs=3)
    assert all(0 <= c.position <= 1 for copies in found.copies for c in copies)
    clashing = {name: F.lit(1) for name in ("tilt", "block", "source_key", "block_start", "position", "row", "start", "place", "own_block")}
    order = mixing.training_order(spark.createDataFrame(rows, DOCS).withColumns(clashing)).toPandas()
    assert order.position.is_monotonic_increasing and order.words.sum() == found.taken.sum()
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_mixed_documents_come_in_training_order(spark, scratch):
    rows = [(i, "abc"[i % 3], "word " * (i % 5)) for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{scratch}/documents.parquet")
    found = [min(r.positions, default=2.0) for r in mixing.source_mix(spark, scratch).collect()]
    assert len(found) == 60 and found == sorted(found)


def test_preferences_share_their_prompt(spark):
    # Made-up chat turns.
    schema = "conv_id int, turn int, role string, text string"
    chosen = [(1, 0, "user", "hé"), (1, 1, "assistant", "good"), (2, 0, "user", None), (None, 0, "user", "lost")]
    rejected = [(1, 0, "user", "hé"), (1, 1, "assistant", "bad"), (2, 0, "user", None), (3, 0, "user", "alone")]
    found = {r.conv_id: r for r in preferences.preference_examples(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert sorted(found) == [1, 2]
    one = found[1]
    assert one.prompt == "<|user|>\nhé<|end|>\n" and one.chosen == "<|assistant|>\ngood<|end|>\n"
    assert [one.rejected[s.start : s.end] for s in one.rejected_learned] == ["bad<|end|>\n"]
    assert (found[2].prompt_turns, found[2].chosen, found[2].chosen_learned) == (1, "", [])


def test_digest_of_basic_finds(spark, scratch):
    spark.createDataFrame([(1, "a@b.c", "s")], DOCS).write.parquet(f"{scratch}/documents.parquet")
    row = personal_data.personal_data_spans(spark, scratch).first()
    assert (row.n_email, row.spans, row.base_sha256) == (1, "email:0:5", sha256(b"email:0:5").hexdigest())
