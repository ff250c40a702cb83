"""Each corpus operator against a plain version, over odd rows and over an empty table."""

from __future__ import annotations

import random
import re
import zlib

import brute_force
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from engagelake.llm import decontamination, fuzzy_lines, jaccard_join, packing, personal_data, repeated_passages, robust_outliers, token_counts, toxicity, url_rules
from engagelake.llm.components import connected_components
from engagelake.llm.tables import per_block
from engagelake.llm.token_counts import tokenizer_path


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def ordered(expected):
    return sorted(expected, key=repr)


def test_near_duplicate_groups(odd_docs, odd_rows, no_docs):
    assert rows(jaccard_join.similar_documents(odd_docs)) == ordered(brute_force.near_groups([r[:2] for r in odd_rows]))
    assert rows(jaccard_join.similar_documents(no_docs)) == []


def test_copies_edited_around_the_threshold(spark):
    rng = np.random.default_rng(11)
    base, texts = [f"w{i}" for i in range(200)], []
    for i in range(90):
        words = list(base)
        for at in rng.choice(200, i % 9, replace=False):
            words[at] = f"edit{i}"
        texts.append((i, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    expected = brute_force.near_groups(texts)
    assert 1 < len({group for _, _, group in expected}) < 45
    assert rows(jaccard_join.similar_documents(docs)) == ordered(expected)


def test_one_document_stays_of_each_group(odd_docs, odd_rows, no_docs):
    kept = jaccard_join.one_of_each_group(odd_docs)
    texts = [r.text for r in kept.collect() if r.text and r.text.split()]
    assert kept.columns == odd_docs.columns
    assert len(texts) == len({frozenset(brute_force.grams(t)) for t in texts})
    assert len(texts) == len({g for d, n, g in brute_force.near_groups([r[:2] for r in odd_rows]) if n}) + 1  # two texts share id 5
    assert jaccard_join.one_of_each_group(no_docs).count() == 0


def test_repeated_passages(odd_docs, odd_rows, no_docs):
    found = repeated_passages.remove_repeated_passages(odd_docs)
    assert rows(found, "doc_id", "n_words", "n_removed", "kept_sha256") == ordered(brute_force.unrepeated([r[:2] for r in odd_rows]))
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


def test_text_statistics(odd_docs, odd_rows, no_docs):
    found = robust_outliers.quality_rules(odd_docs)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert rows(found, "doc_id", *names) == ordered((r[0], *brute_force.statistics(r[1])) for r in odd_rows)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.base_failed and r.kept) for r in found.collect())
    assert robust_outliers.quality_rules(no_docs).count() == 0


def test_token_counts(odd_docs, odd_rows, no_docs):
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = [(r[0], len((r[1] or "").encode()), len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids)) for r in odd_rows]
    assert rows(token_counts.token_counts(odd_docs, path), "doc_id", "n_bytes", "n_tokens") == ordered(expected)
    assert token_counts.token_counts(no_docs, path).count() == 0


def test_packing_is_an_exact_round_trip(odd_docs, odd_rows, no_docs):
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer, expected = Tokenizer.from_file(path), []
    for doc, text, *_ in odd_rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        cuts = sorted({0, *range(len(ids) - 1024, 0, -1024), len(ids)})
        expected += [(doc, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    packed = packing.pack_documents(odd_docs, path)
    assert rows(packed, "doc_id", "piece", "start", "length", "ids_crc32") == ordered(expected)
    filled: dict[int, int] = {}
    for r in packed.orderBy("sequence_id", "offset").collect():
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024
    assert packing.pack_documents(no_docs, path).count() == 0


def test_python_tasks_get_texts_in_small_batches(spark):
    """A batch is held several times at once, so long texts must not add up in it."""
    docs = spark.range(40, numPartitions=1).select("id", F.repeat(F.lit("word "), 200_000).alias("text"))
    met = per_block(docs, "text", ["id"], "id long, texts long", lambda data, offsets: {"texts": np.full(len(offsets) - 1, len(data) // 1_000_000)}, limit=1 << 30)
    assert max(r.texts for r in met.collect()) <= 8 and met.count() == 40


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_takes_the_tightest_open_sequence(seed):
    lengths = np.random.default_rng(seed).integers(1, 65, 300)
    room, expected = [], []
    for n in sorted(lengths.tolist(), reverse=True):
        fits = [r for r in room if r >= n]
        if fits:
            room.remove(min(fits))
        expected.append(64 - (min(fits) if fits else 64))
        room.append((min(fits) if fits else 64) - n)
    sequence, offset = packing.best_fit(lengths, 64)
    assert offset[np.argsort(-lengths, kind="stable")].tolist() == expected
    assert sequence.max() + 1 == len(room)


def test_personal_data(odd_docs, odd_rows, no_docs):
    found = personal_data.find_personal_data(odd_docs)
    assert rows(found, "doc_id", "spans") == ordered((r[0], brute_force.personal_spans(r[1])) for r in odd_rows)
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_labels_reveal_unseen_identifiers(spark):
    # All addresses and account names are invented.
    texts = [f"write to contact: user{i}@mail.example.com today" for i in range(12)] + ["write to contact: user77_at_mail today", "room: 4711 is free"]
    spans = [r.spans for r in personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert spans[12:] == ["email:18:32", ""]


def test_found_identifiers_reveal_further_labels(spark):
    # All addresses and numbers are invented.
    texts = [f"contact: user{i}@mail.example.com" for i in range(40)] + [f"contact: KX{i}77" for i in range(6)]
    texts += [f"passport: KX{i}77." for i in range(6)] + ["passport: ZZ9901"]
    texts += [f"well my passport number is KX{i}77 ok" for i in range(6)] + ["now my passport number is QQ1234.", "the room number was 4711"]
    spans = [r.spans for r in personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert spans[46:53] == ["email:10:15"] * 6 + ["email:10:16"]
    assert spans[53:] == ["email:27:32"] * 6 + ["email:26:32", ""]


def test_mixed_labels_are_not_trusted(spark):
    # All addresses are invented.
    texts = [f"source: 10.0.0.{i} here" for i in range(10)] + [f"source: paper{chr(97 + i)} here" for i in range(10)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.doc_id for r in found.where("spans <> ''").orderBy("doc_id").collect()] == list(range(10))


def test_benchmark_items_inside_documents(spark, odd_docs, odd_rows, no_docs):
    long_text = max((r[1] for r in odd_rows if r[1] and " " in r[1]), key=len)
    items = [(1, " ".join(long_text.split()[500:530])), (2, "nowhere " * 9), (3, None), (None, "one"), (1, ""), (4, " ".join(long_text.split()[700:703]))]
    table = spark.createDataFrame(items, "item_id long, text string")
    spaced = lambda text: f" {' '.join(re.split('[ \t-\r]+', (text or '').lower()))} "
    short = {(d, i) for d, t, *_ in odd_rows for i, x in items if x and len(x.split()) < 5 and spaced(x) in spaced(t)}
    expected = {(d, i) for d, t, *_ in odd_rows for i, x in items if (g := brute_force.grams(x)) and 100 * len(g & brute_force.grams(t)) >= 80 * len(g)} | short
    assert any(i == 4 for _, i in short)
    found = decontamination.contained_items(odd_docs, table)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert decontamination.without_items(odd_docs, table).count() == sum(r[0] not in {d for d, _ in expected} for r in odd_rows)
    assert decontamination.contained_items(no_docs, table).count() == decontamination.contained_items(odd_docs, table.limit(0)).count() == 0


def test_lines_are_kept_once(spark, no_docs):
    line = "the quick brown fox jumps over the lazy dog while seventeen curious otters watch from the river bank and wonder what all of the noise could possibly be about today"
    texts = ["short line\n" + line, line.upper() + "! 12\nshort line", line.replace("noise", "noises") + "\nown words that nobody else has", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in fuzzy_lines.drop_repeated_lines(docs).collect()}
    assert kept == {0: texts[0], 1: "", 2: "own words that nobody else has", 3: None, 4: ""}
    assert fuzzy_lines.drop_repeated_lines(no_docs).count() == 0


def test_short_and_unspaced_lines_are_kept_once(spark):
    long = "今日は天気がとても良いので川のそばを歩いて友達の家まで行きました"
    texts = [f"Menu\n12-34\n\n{long}\nContact us today", f"menu:\n12-35\n\n{long.replace('川', '海')}\nContact us todat", f"12-34\nno\n{long}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in fuzzy_lines.drop_repeated_lines(docs).collect()}
    assert kept == {0: texts[0], 1: "12-35\n", 2: "no"}


def test_edited_lines_are_found(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(5))
    pairs = []
    for n in (12, 20, 32, 60):
        for _ in range(50):
            words = [word() for _ in range(n)]
            edited = list(words)
            for i in rng.sample(range(n), n // 12):  # a word of each twelve is replaced
                edited[i] = word()
            pairs.append((" ".join(words), " ".join(edited)))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(x for pair in pairs for x in pair)], "doc_id long, text string")
    removed = [r.doc_id for r in fuzzy_lines.drop_repeated_lines(docs).where("n_removed = 1").collect()]
    assert all(i % 2 for i in removed)
    assert len(removed) >= 0.9 * len(pairs)


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    urls = [None, "", "no scheme", "http://", "http://NET/", "http://net", "x://a.example.net/en/1?q=://b", "http://badexample.net/en/", "https://m.example.com/de/#t", "http://example.com/DE/", "http://a.b.org/fr/x", "http://org.net.de/"]

    def judge(url):
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    pages = spark.createDataFrame([*enumerate(urls), (None, urls[4])], "page_id long, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    assert rows(url_rules.judge_urls(pages, table)) == ordered((i, *judge(u)) for i, u in [*enumerate(urls), (None, urls[4])])
    assert url_rules.judge_urls(pages, table.limit(0)).where("verdict = 'allow' and rule is null").count() == len(urls) + 1
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0


def test_toxicity_on_held_out_texts(spark, odd_docs, no_docs):
    # Invented texts; "vile" and "scum" stand for abuse.
    rng = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(300)])
    labels = rng.random(1500) < 0.3
    texts = [" ".join(np.insert(rng.choice(words, 60), 30, rng.choice(["vile", "scum"])) if y else rng.choice(words, 60)) for y in labels]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    known = spark.createDataFrame([(i, int(labels[i])) for i in range(1000)], "doc_id long, toxic int")
    model = toxicity.train(toxicity.labelled_texts(docs, known))
    new = toxicity.score_toxicity(docs, model).where("doc_id >= 1000").orderBy("doc_id").collect()
    assert np.mean([r.predicted == y for r, y in zip(new, labels[1000:], strict=True)]) > 0.95
    scored = toxicity.score_toxicity(odd_docs, model)
    assert scored.where("score between 0 and 1").count() == odd_docs.count()
    named = odd_docs.withColumns({"score": F.lit("own"), "rejected": F.lit(3)})
    kept = toxicity.without_toxic(named, model)
    assert kept.columns == named.columns and kept.where("score = 'own' and rejected = 3").count() == scored.where("not rejected").count()
    assert toxicity.score_toxicity(no_docs, toxicity.train(toxicity.labelled_texts(no_docs, known))).count() == 0


def test_toxicity_is_learnt_from_every_group_of_texts(spark, monkeypatch):
    # Invented texts; each of the made-up words "bad0" to "bad39" stands for abuse and is in few texts.
    monkeypatch.setattr(toxicity, "GROUP_TEXTS", 400)
    rng = np.random.default_rng(5)
    rows = [(i, " ".join([*rng.choice([f"w{k}" for k in range(90)], 20), *([f"bad{i // 3 % 40}"] if i % 3 == 0 else [])]), "en", int(i % 3 == 0)) for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    texts = toxicity.labelled_texts(docs, docs.select("doc_id", "toxic"))
    assert texts.count() == 2400
    scored = toxicity.score_toxicity(docs, toxicity.train(texts))
    assert scored.where("predicted = toxic").count() > 2300


def test_components_reach_the_least_node(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 100), (7, 7)]
    found = dict(rows(connected_components(spark.createDataFrame(chain, "a long, b long"))))
    assert found == dict.fromkeys(range(41), 0) | {90: 90, 100: 90}
