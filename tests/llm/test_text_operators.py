"""The text operators against plain restatements of their rules, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import subprocess
import sys
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quire.llm import (mixing, ngram_join, packing, personal_data, quality_classifier, quality_rules,
                       repeated_passages, secret_scan, toxicity, vector_search)
from quire.llm.common import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string"


def sentence(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeghilmnorstu"), 5)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, empty, null, very long and repeated texts; ``size`` clashes with a name that operators use."""
    base = sentence(1, 300)
    near = base.split()
    near[20] = "changed"
    texts = [base, " ".join(near), base, None, "", "  \n", "one", "one two three", sentence(2, 120), sentence(3, 40_000),
             "x" * 399, "é" * 500, "same line here\n" * 80, sentence(4, 90) + "\n" + base[:900], base.upper()]
    rows = [(i, t, None if i % 5 == 4 else "en", None if i % 4 == 3 else f"s{i % 3}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, base, "en", "s0", "x")], SCHEMA)


def collected(df):
    return [tuple(r) for r in df.collect()]


def test_packing_covers_every_token_once(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    pieces = packing.pack(docs, path).collect()
    whole = packing.Tokenizer.from_file(path)
    expected = Counter()
    for text in (r.text or "" for r in docs.collect()):
        expected[np.array(whole.encode(text, add_special_tokens=False).ids + [2], "<u4").tobytes()] += 1
    by_sequence, found = {}, Counter()
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append(p)
        assert len(p.ids) == 4 * p.length
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == 4096 or at & (at - 1) == 0
    single = [p for p in pieces if p.doc_id not in (0, None)]
    for doc in {p.doc_id for p in single}:
        own = sorted((p for p in single if p.doc_id == doc), key=lambda p: p.start)
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        found[b"".join(bytes(p.ids) for p in own)] += 1
    assert not found - expected and sum(p.length for p in pieces) == sum(len(k) // 4 * n for k, n in expected.items())


def test_similar_groups_match_brute_force(docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        words = WORD.findall((r.text or "").translate(lower))
        sets[r.doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    got = ngram_join.similar_groups(docs)
    assert set(collected(got.where("doc_id is not null"))) == {(i, len(s), group[i]) for i, s in sets.items()}
    kept = ngram_join.drop_similar(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if group[i] == i} | {None}


def test_groups_in_blocks_follow_chains():
    rng = np.random.default_rng(5)
    start = rng.integers(0, 2**63, 100).astype(np.uint64)
    chain = [np.sort(start)]
    for k in range(30):
        own = chain[-1].copy()
        own[rng.integers(0, 100, 8)] = rng.integers(0, 2**63, 8).astype(np.uint64)
        chain.append(np.unique(own))
    sets = [chain[i] for i in rng.permutation(len(chain))] + [np.unique(rng.integers(0, 2**63, 60).astype(np.uint64))]
    group = ngram_join.groups(sets)
    assert len(set(group[:-1])) == 1 and group[-1] == len(sets) - 1


def test_linked_sets_share_a_first_run():
    rng = np.random.default_rng(8)
    for size in [*range(1, 90), 300, 1000] * 6:
        one = np.unique(rng.integers(0, 2**63, size).astype(np.uint64) * np.uint64(2))
        lost = int(rng.integers(0, size // 5 + 1))
        new = rng.integers(0, 2**63, int(rng.integers(0, size // 4 - lost + 1)) if size // 4 > lost else 0)
        other = np.union1d(rng.permutation(one)[lost:], new.astype(np.uint64))
        if ngram_join.linked(len(np.intersect1d(one, other)), len(one), np.array(len(other))):
            assert len(np.intersect1d(ngram_join.first_runs(one), ngram_join.first_runs(other)))


def test_large_groups_of_near_copies_are_not_multiplied(spark, monkeypatch):
    words = [f"word{k}" for k in range(200)]
    rows = [(i, " ".join(words[:4 * i] + [f"new{i}"] + words[4 * i + 1:])) for i in range(40)]
    compared, products = [], ngram_join._products

    def counted(dealt, *rest):
        compared.append(dealt.count())
        return products(dealt, *rest)

    monkeypatch.setattr(ngram_join, "PRODUCT_ROWS", 5)
    monkeypatch.setattr(ngram_join, "_products", counted)
    got = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.component_id) for r in got.collect()} == {(i, 0) for i, _ in rows}
    assert sum(compared) <= 3 * len(rows)


def test_mixing_meets_targets(docs):
    sized = docs.select("doc_id", "source", mixing.n_words(F.col("text")).alias("size"))
    rows = mixing.mix(sized, mixing.cuts(sized, range_rows=3)).collect()
    by_source = {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        by_source.setdefault(r.source, []).append(r)
    total = sum(r.size for r in rows)
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(1.5 * total)
    for own in by_source.values():
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 2 * own[0].source_size + 1e-6
        assert abs(sum(r.taken for r in own) - own[0].target) <= 3  # equal rows at a cut share what is left
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.where("text is null").count() == 0


def test_repeated_passages_match_brute_force(docs):
    seen, rows = Counter(), docs.where("doc_id is null or doc_id <> 9").select("doc_id", "text")
    texts = [(r.doc_id, (r.text or "").encode()) for r in rows.collect()]
    for _, t in texts:
        seen.update(t[k:k + 400] for k in range(len(t) - 399))
    expected = []
    for doc, t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 399):
            if seen[t[k:k + 400]] > 1:
                gone[k:k + 400] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        expected.append((doc, len(t), spans, np.frombuffer(t, np.uint8)[~gone].tobytes()))
    got = repeated_passages.remove_repeats(rows)
    assert Counter((r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept)) for r in got.collect()) == Counter(expected)


def test_quality_counts_match_plain_counts(docs):
    for r in quality_rules.judge(docs).collect():
        text = r.text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.kept and r.base_failed)


def test_clean_texts_in_rare_languages_are_kept(spark):
    """Made-up languages of 100 words each: one has most documents, one under 1% of them, one a single document."""
    rng = np.random.default_rng(6)
    words = {lang: sentence(seed, 100).translate({ord(c): chr(first + ord(c)) for c in "abcdeghilmnorstu"}).split()
             for lang, seed, first in (("often", 1, 0), ("rare", 2, 0x390 - 97), ("single", 3, 0x430 - 97))}
    rows = [(lang, " ".join(rng.choice(words[lang], n)), True)
            for lang, times, n in (("often", 2600, 60), ("rare", 25, 250), ("single", 1, 250)) for _ in range(times)]
    rows += [(lang, " ".join(f"#{k}|" for k in range(250)), False) for lang in ("often", "rare")]
    judged = quality_rules.judge(spark.createDataFrame(rows, "lang string, text string, clean boolean"))
    wrong = judged.where("kept <> clean").groupBy("lang", "clean").count()
    assert collected(wrong) == []


def test_references_count_every_word(spark):
    """The most common word stands once in each text, below thousands of words that are more frequent there."""
    texts = [("en", "common " + " ".join(f"w{i}x{k} w{i}x{k}" for k in range(3000))) for i in range(8)]
    table = spark.createDataFrame(texts, "lang string, text string")
    few, many = (quality_rules.references(table.repartition(n)) for n in (1, 8))
    assert all(np.array_equal(a, b) for a, b in zip(few, many))
    assert few.shares.max() == 8 / (8 + 2 * (quality_rules.COMMON_WORDS - 1))


def test_pattern_spans_are_leftmost_matches():
    text = "a@b a.b@c.de, x@y@z.org 1.2.3.4.5.6.7.8 999.1.1.1 or 4111 1111 1111 1111 and +1 (212) 555-0148. ü q@r.st"
    emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans = personal_data.pattern_spans(text)
    assert [(s, e) for s, k, e in spans if k == "email"] == emails
    assert [text[s:e] for s, k, e in spans if k == "ip"] == ["1.2.3.4", "5.6.7.8"]
    assert [text[s:e] for s, k, e in spans if k == "card"] == ["4111 1111 1111 1111"]
    assert [text[s:e] for s, k, e in spans if k == "phone"] == ["+1 (212) 555-0148"]
    assert personal_data.pattern_spans("0" * 20_000 + ".1.1.1")[0][1] == "ip"


def test_personal_data_adds_unusual_forms(spark, docs):
    assert personal_data.find(docs).where("spans <> ''").count() == 0
    made_up = spark.createDataFrame([(1, "Call me on 555 0142 778 after six"), (2, "In 1998 the town had 12000 people")],
                                    "doc_id long, text string")
    assert collected(personal_data.find(made_up).select("doc_id", "spans").orderBy("doc_id")) == [
        (1, "phone:11:23"), (2, "")]


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in np.round(rng.normal(0, 0.2, 8), 2)]) for i in range(300)]
    vectors[7] = (7, vectors[8][1])  # a tie
    odd = [(None, vectors[0][1]), (900, None), (950, [float("nan")] * 8), (951, [None] * 8)]
    table = spark.createDataFrame(vectors + odd + vectors[:3], "vec_id long, embedding array<float>")
    points = np.floor(256 * np.array([v for _, v in vectors], np.float32).astype(float))
    expected = []
    for q in range(0, 300, 50):
        scores = points @ points[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, k + 1, i, int(scores[i])) for k, i in enumerate(order)]
    assert sorted(collected(vector_search.top_matches(table, F.col("vec_id") % 50 == 0))) == sorted(expected)


def test_secrets_are_found_and_replaced(spark, docs):
    model = secret_scan.train(secret_scan.sample_findings(spark, 1200))
    key = hashlib.sha1(b"made up for this test").hexdigest()
    rows = [(1, f'set token = "{key}" here'), (2, f"see commit {key[::-1]} there"), (3, None), (4, "")]
    made_up = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(collected(secret_scan.redact(made_up, model)), key=lambda r: r[0]) == [
        (1, f'set token = "{secret_scan.PLACEHOLDER}" here'), *rows[1:]]
    assert secret_scan.redact(docs, model).count() == docs.count()


def test_training_computes_each_finding_once(spark):
    """However many jobs the forest needs."""
    findings, seen = secret_scan.sample_findings(spark, 600), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    secret_scan.train(findings.mapInArrow(counted, findings.schema))
    assert seen.value == findings.count()


def test_long_secrets_are_replaced_whole(spark):
    """A key of 2,400 characters, made up for this test."""
    model = secret_scan.train(secret_scan.sample_findings(spark))
    key = "".join(base64.b64encode(hashlib.sha256(bytes([i])).digest()[:30]).decode() for i in range(60))
    table = spark.createDataFrame([(1, f"    client-key-data: {key}\n")], "doc_id long, text string")
    assert collected(secret_scan.scan(table, model).select("candidate", "is_secret")) == [(key, True)]
    assert collected(secret_scan.redact(table, model)) == [(1, f"    client-key-data: {secret_scan.PLACEHOLDER}\n")]


def test_short_passwords_are_replaced(spark):
    """Passwords made up for this test, and harmless values in the same places."""
    model = secret_scan.train(secret_scan.sample_findings(spark))
    secret = ["password=531c0d9a2e", "secret=9b1f04c7aa52", 'password = "Tr0ub4dor&3xyz!"', "my_database_password=k3Vq9!xT",
              '{"password":"it\'s4Me%2"}', "user=joe;pwd=Hj7#kq2P;host=db1", "token: 8fQ2\\Ez1"]
    values = ["531c0d9a2e", "9b1f04c7aa52", "Tr0ub4dor&3xyz!", "k3Vq9!xT", "it's4Me%2", "Hj7#kq2P", "8fQ2\\Ez1"]
    harmless = ["password: required", "token = None", "password=$PASSWORD", "secret: nobody knew", "max_tokens=4096",
                "author: Smith42", "password = getpass()", "the number 531c0d9a2e"]
    table = spark.createDataFrame(list(enumerate(secret + harmless)), "doc_id long, text string")
    assert [t for _, t in sorted(collected(secret_scan.redact(table, model)))] == [
        t.replace(v, secret_scan.PLACEHOLDER) for t, v in zip(secret, values)] + harmless


def test_rows_of_one_id_keep_their_own_secrets(spark):
    """A key made up for this test is announced as a secret in one text and as a commit in another."""
    model = secret_scan.train(secret_scan.sample_findings(spark))
    key = hashlib.sha1(b"made up for this test").hexdigest()
    texts = [f'set token = "{key}" here', f"see commit {key} there"]
    table = spark.createDataFrame([(i, t) for i in (None, 7) for t in texts], "doc_id long, text string")
    assert Counter(collected(secret_scan.redact(table, model))) == Counter(
        (i, t) for i in (None, 7) for t in (texts[0].replace(key, secret_scan.PLACEHOLDER), texts[1]))


def test_classifiers_separate_held_out_texts(spark, docs):
    good = [sentence(i, 150) for i in range(160)]
    bad = [" | ".join(sentence(i, 150).split()) for i in range(160)]
    toxic = [sentence(i, 100) + " dolt " + sentence(900 + i, 30) + (" oafish" if i % 2 else " oafs") for i in range(160)]
    labelled = lambda ones, zeros: spark.createDataFrame(
        [(t, 1) for t in ones] + [(t, 0) for t in zeros], "text string, label int")
    held_out = spark.createDataFrame([(1, good[150]), (0, bad[150])], "doc_id long, text string")
    scored = quality_classifier.score_documents(held_out, labelled(good[:140], bad[:140]))
    assert all((r.quality_score >= 0.7) == bool(r.doc_id) for r in scored.collect())
    model = toxicity.ToxicityModel(toxic[:60] + good[:140], np.array([1] * 60 + [0] * 140))
    scores = model.scores(pa.array([*toxic[100:], *good[140:], None, ""]))
    assert (scores[:60] >= 0.7).all() and (scores[60:] < 0.7).all()
    assert toxicity.score_documents(docs, labelled(toxic[:30], good[:60])).where("toxicity is null").count() == 0


def test_empty_tables(docs):
    none = docs.where("false")
    assert ngram_join.similar_groups(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert quality_rules.judge(none).count() == 0
    assert mixing.mix_documents(none).count() == 0
    assert packing.pack(none, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)).count() == 0
    assert vector_search.top_matches(none.selectExpr("doc_id as vec_id", "array(1f) as embedding"), F.lit(True)).count() == 0


def repeated_bytes(texts: dict[int, bytes], size: int = 400) -> dict[int, bytes]:
    """What is left of each text once all bytes in strings of ``size`` bytes that start twice are gone."""
    seen = Counter(t[i:i + size] for t in texts.values() for i in range(len(t) - size + 1))
    left = {}
    for doc, t in texts.items():
        gone = np.zeros(len(t) + 1, int)
        for i in range(len(t) - size + 1):
            if seen[t[i:i + size]] > 1:
                gone[i] += 1
                gone[i + size] -= 1
        left[doc] = bytes(np.frombuffer(t, np.uint8)[np.cumsum(gone)[:-1] == 0])
    return left


def test_passages_go_from_400_bytes_on_in_many_blocks(spark, monkeypatch):
    """Passages of 300 to 600 bytes stand in two texts each; those of 400 bytes and more go, whatever their number of words."""
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 3000)
    texts = {}
    for k, size in enumerate([300, 330, 399, 400, 401, 450, 520, 600]):
        passage = sentence(100 + k, 120)[:size]
        for copy in (0, 1):
            texts[2 * k + copy] = (sentence(200 + 2 * k + copy, 90) + "|/"[copy] + passage
                                   + "#+"[copy] + sentence(300 + 2 * k + copy, 60)).encode()
    docs = spark.createDataFrame([(i, t.decode()) for i, t in texts.items()], "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == repeated_bytes(texts)
    assert [len(texts[2 * k]) - len(got[2 * k]) for k in range(8)] == [0, 0, 0, 400, 401, 450, 520, 600]


def test_samples_fill_their_buckets_evenly():
    text = pa.array([sentence(k, 3000) for k in range(30)])
    samples = np.concatenate([repeated_passages.Suffixes(c).samples() for c in repeated_passages.chunks(text)])
    held = np.bincount((samples >> np.uint64(61)).astype(int), minlength=8)
    assert held.max() < 2 * held.min()


def test_packing_needs_no_installed_package(tmp_path):
    """The workers of this session cannot import the library: only the driver's own path holds it."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(packing.__file__))))
    code = f"""
import os, sys
sys.path.insert(0, {root!r})
from quire.llm import packing
from quire.session import build_session
spark = build_session("local[1]", 1)
docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
print("packed", {{r.doc_id for r in packing.pack(docs, path).collect()}})
"""
    env = {k: v for k, v in os.environ.items() if k not in ("PYTHONPATH", "PYSPARK_GATEWAY_PORT", "PYSPARK_GATEWAY_SECRET")}
    run = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "packed {1, 2}" in run.stdout, run.stderr[-2000:]


def test_any_column_name_may_stand_beside_the_text(spark, docs):
    """Names that the operators would otherwise use themselves; the columns come back as they were."""
    names = ["_text", "_id", "_secrets", "_gone", "_label", "_quality"]
    more = docs.where("doc_id < 9").select("doc_id", "text", "lang", *(F.lit(n).alias(n) for n in names))
    labelled = spark.createDataFrame([("good words here", 1), ("bad bad bad", 0)], "text string, label int")
    model = secret_scan.train(secret_scan.sample_findings(spark, 600))
    for made in (ngram_join.drop_similar(more), secret_scan.redact(more, model),
                 quality_classifier.score_documents(more, labelled, "score").drop("score")):
        rows = made.collect()
        assert rows and set(made.columns) == set(more.columns)
        assert all(r[n] == n for r in rows for n in names)
    assert personal_data.find(more).count() == quality_rules.judge(more).count() == more.count()


def test_stored_tables_leave_no_shuffled_rows(spark):
    """Jobs of many steps would otherwise fill the disks with the rows of steps that are over."""
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        files = disk.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before, numbers = shuffled(), spark.range(1000).repartition(3, "id")
    table, until = stored(numbers, "numbers"), time.monotonic() + 5
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert table.count() == 1000
