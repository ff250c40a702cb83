"""Encoding, repetitions and spelling variants against the tokenizers library and plain versions."""

from __future__ import annotations

import random

import brute_force
import numpy as np
import pytest
from tokenizers import Tokenizer

from engagelake.llm import byte_pairs, periodic_runs, spelling_variants
from engagelake.llm.fingerprints import mix
from engagelake.llm.tables import saved
from engagelake.llm.token_counts import tokenizer_path


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_encode_and_decode_as_the_tokenizers_library_does(odd_docs, odd_rows, no_docs, name):
    path = tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    coded = byte_pairs.decode_ids(byte_pairs.encode_texts(odd_docs, path), path)
    found = sorted((r.doc_id is None, r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.n_tokens, r.decoded) for r in coded.collect())
    expected = []
    for doc, text, *_ in odd_rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc is None, doc, ids, len(ids), tokenizer.decode(ids, skip_special_tokens=False)))
    assert found == sorted(expected)
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(no_docs, path), path).count() == 0


def test_long_words_merge_as_short_ones_do():
    with open(tokenizer_path("byte_bpe_50k.json"), "rb") as f:
        merges = byte_pairs.Merges(f.read())
    rng = random.Random(2)
    for n in range(1, 120):
        word = "".join(rng.choice("theinra") for _ in range(n))
        parts = [merges.ids[c] for c in word]
        assert merges._scan(parts[:]) == merges._by_heap(parts)


def test_decoding_keeps_other_columns_and_replaces_an_earlier_text(spark):
    rows = spark.createDataFrame([(1, None, "old", "a"), (2, b"", "old", None)], "doc_id long, ids binary, decoded string, spelled string")
    assert [tuple(r) for r in byte_pairs.decode_ids(rows, tokenizer_path("word_bpe_49k.json")).orderBy("doc_id").collect()] == [(1, None, "a", ""), (2, b"", None, "")]


@pytest.mark.parametrize("seed", range(40))
def test_runs_of_random_words(seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(20):
        words = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(rng.randrange(150))]
        start = rng.randrange(len(words) + 1)
        period = rng.randint(1, max(1, (len(words) - start) // 2))
        texts.append([w if i < start or rng.random() < 0.005 else words[start + (i - start) % period] for i, w in enumerate(words)])
    expected, before = [], 0
    for words in texts:
        expected += [(before + s, before + s + n, q) for s, n, q in brute_force.periodic_runs(words)]
        before += len(words)
    text = np.repeat(np.arange(len(texts)), [len(w) for w in texts])
    assert [tuple(r) for r in periodic_runs.find_runs(mix(np.array([w + 1 for t in texts for w in t])), text).tolist()] == expected


def test_collapsed_texts(spark, odd_docs, odd_rows, no_docs):
    again = [(100, "so a b\nc d a b c d a b c d a b c e"), (101, " ".join(["la"] * 11)), (102, " ".join(["la"] * 5000)), (103, "x y " * 6 + "- " + "v w " * 6)]
    extra = spark.createDataFrame(again, "doc_id long, text string")
    found = periodic_runs.collapse_runs(odd_docs.select("doc_id", "text").union(extra))
    expected = []
    for doc, text in [r[:2] for r in odd_rows] + again:
        words = brute_force.words(text)
        runs = brute_force.periodic_runs(words) if len(words) < 10_000 else []  # the long text is random
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        expected.append((doc, len(runs), *best, best[1] and 1000 * best[1] // best[2], runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sorted(((*r[:6], [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()), key=repr) == sorted(expected, key=repr)
    assert {r.doc_id: r.collapsed for r in found.where("doc_id > 99").collect()}[100] == "so a b c d e"
    assert periodic_runs.collapse_runs(no_docs).count() == 0


def test_variants_of_made_up_words(spark, odd_docs, odd_rows, no_docs):
    rng = random.Random(4)
    base = ["".join(rng.choice("abcé÷o") for _ in range(rng.randint(4, 8))) for _ in range(60)]
    words = []
    for word in base:
        for _ in range(rng.choice([3, 8, 40])):
            at, letter = rng.randrange(len(word)), rng.choice("abcé")
            words += [word, rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :], word.upper()])]
    texts = [(None, " ".join(words[i : i + 50])) for i in range(0, len(words), 50)] + [(1, "settled settled settled 1settled2 settle世settle settle " + "z" * 70_000)]
    extra = spark.createDataFrame(texts, "doc_id long, text string")
    found = spelling_variants.spelling_variants(odd_docs.select("doc_id", "text").union(extra))
    expected = brute_force.variants([r[1] for r in odd_rows] + [t for _, t in texts])
    assert len({root for _, _, root, *_ in expected}) < len(expected)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert spelling_variants.spelling_variants(no_docs).count() == 0


def test_signatures_are_never_sent_through_the_driver(spark):
    words = saved(spark.range(300).selectExpr("concat('word', id) word", "id n"), "words")
    assert "Broadcast" not in spelling_variants.near_words(words)._jdf.queryExecution().executedPlan().toString()
