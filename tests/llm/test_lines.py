"""Lines kept once, against comparing every line with every other."""

from __future__ import annotations

import random
import time

import brute_force
import numpy as np

from engagelake.llm import fuzzy_lines, linking
from engagelake.llm.tables import discard, saved
from engagelake.plans.storage import FREE_SHUFFLES, path_exists


def table_folder(table):
    return table._jdf.queryExecution().analyzed().collectLeaves().head().relation().location().rootPaths().head().toString()


def test_lines_within_the_edits_allowed_are_one_group(spark):
    rng = random.Random(8)
    lines = []
    for size in (5, 9, 10, 11, 19, 20, 29, 33, 38, 43, 44):
        for _ in range(4):
            line = "".join(rng.choice("abcdé世 ") for _ in range(size)).strip() or "abc"
            lines.append(line)
            for _ in range(6):
                edited = list(line)
                for _ in range(rng.randint(1, size // 10 + 1)):
                    at = rng.randrange(len(edited))
                    edited[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
                lines.append("".join(edited) or line)
    lines += ["Same, line!", "same LINE 7", "12 34", "12\t34", "12 35", "", "  "]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 9]) for i in range(0, len(lines), 9)]
    docs = spark.createDataFrame([(i, t, 5, "k") for i, t in enumerate(texts)], "doc_id long, text string, length long, print string").repartition(5)
    found = fuzzy_lines.drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [r.text for r in found] == brute_force.lines_once(texts)
    assert {(r.length, r.print) for r in found} == {(5, "k")}
    assert sum(r.n_removed for r in found) > 100


def test_long_lines_with_scattered_typos(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 9)))
    lines = [" ".join(word() for _ in range(rng.choice([12, 25, 60]))) for _ in range(300)]
    edited = []
    for line in lines:
        letters = list(line)
        for at in rng.sample(range(len(line)), len(line) // 12):
            letters[at] = rng.choice("aeiou")
        edited.append("".join(letters))
    docs = spark.createDataFrame([(0, "\n".join(lines)), (1, "\n".join(edited))], "doc_id long, text string")
    removed = [r.n_removed for r in fuzzy_lines.drop_repeated_lines(docs).orderBy("doc_id").collect()]
    assert removed[0] == 0 and removed[1] >= 285


def test_few_search_keys_find_edited_lines():
    """Search keys are most of what a job moves, so a line has few; a tenth of its letters may still change."""
    rng = random.Random(10)
    lines = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.choice([60, 150, 400]))) for _ in range(500)]
    edits = {"replaced": lambda c: rng.choice("aeiou"), "deleted": lambda c: ""}

    def keys(texts):
        data = "".join(texts).encode()
        found = fuzzy_lines._describe(np.frombuffer(data, np.uint8), np.cumsum([0, *map(len, texts)]), 90)
        assert np.bincount(found["row"]).max() <= 14
        return set(zip(found["row"].tolist(), found["gram"].tolist()))

    for kind, change in edits.items():
        edited = []
        for line in lines:
            letters = list(line)
            for at in rng.sample(range(len(line)), len(line) // 10):
                letters[at] = change(letters[at])
            edited.append("".join(letters))
        assert len({row for row, _ in keys(lines) & keys(edited)}) >= 450, kind


def test_columns_named_like_the_counts_stay(spark):
    rows = [(1, "a line that is there twice\nand one", 7, "x", 33), (2, "A line that is there twice!\nmore", 8, None, 32), (3, "and one", 9, "z", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed int, n_lines string, n_chars int")
    found = fuzzy_lines.with_lines_once(docs)
    assert found.columns == docs.columns
    assert [tuple(r) for r in found.orderBy("doc_id").collect()] == [rows[0], (2, "more", 8, None, 4)]


def test_shuffle_files_go_once_a_table_is_written(spark):
    """Files of finished shuffles would otherwise add up over the steps of a job."""
    folder = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = folder.getAllFiles().size()
    kept = spark.conf.get(FREE_SHUFFLES)
    rows = saved(spark.range(1000).repartition(7, "id"), "numbers")
    for _ in range(50):
        if folder.getAllFiles().size() <= before:
            break
        time.sleep(0.1)
    assert folder.getAllFiles().size() <= before
    assert rows.count() == 1000 and spark.conf.get(FREE_SHUFFLES) == kept


def test_used_up_tables_are_removed(spark, monkeypatch):
    """Large tables of a job would otherwise add up on the shared disk; tables that a job was given stay."""
    written = {}

    def noted(df, name):
        written.setdefault(name, []).append(saved(df, name))
        return written[name][-1]

    monkeypatch.setattr(linking, "saved", noted)
    monkeypatch.setattr(fuzzy_lines, "saved", noted)
    texts = ["one line that two texts have\nand another", "One line that two texts had\nmore of it", "something else"]
    docs = saved(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "given")
    assert [r.n_removed for r in fuzzy_lines.drop_repeated_lines(docs).orderBy("doc_id").collect()] == [0, 1, 0]
    for name in ("shared_lists", "list_members", "open_lists", "lines", "distinct_lines"):
        for table in written[name]:
            assert not path_exists(spark, table_folder(table)), name
    other = docs.select("*")
    discard(other)
    assert docs.count() == 3
