from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, row int, gram string"


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: copies, near copies, shared passages and lines, odd characters, nulls, a very long text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéß世") for _ in range(rng.randint(2, 7))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    base, passage, line = prose(120), prose(40), prose(12)
    near = [" ".join("edited" if i == k * 9 else w for i, w in enumerate(base.split())) for k in range(1, 8)]
    # The addresses, numbers and the card number are invented for this test.
    private = f"{prose(20)} me.too@mail.example.com_x@b.example.org 10.0.0.255 300.1.1.1 4111 1111 1111 1111 +1 (555) 010-9999 +12"
    texts = [None, "", " \n\t ", "one", "One two\x0bthree", base, base, *near, f"{prose(60)} {passage} {prose(30)}", f"{passage}\n{prose(50)}"]
    texts += [f"{line}\n{prose(70)}", f"{prose(70)}\n{line.upper()}!\n{line}", private, "a b c " * 40, prose(30_000), "x" * 200_000, "\u00a0 \u2003<|endoftext|> don't"]
    rows = [(i, t, ["en", "de", None][i % 3], "s0" if i % 2 else None) for i, t in enumerate(texts)]
    return rows + [(None, base, "en", None), (3, "one", None, None), (3, "one", None, None), (5, prose(10), "en", "s1")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd texts with further columns whose names an operator might use itself."""
    return spark.createDataFrame([(*r, len(r[1] or ""), "h", 7, "g") for r in odd_rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
