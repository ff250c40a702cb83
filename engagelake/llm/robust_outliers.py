"""Quality rules: plain limits, then robust multivariate outliers per language and source.

The minimum covariance determinant takes the three quarters of a group's documents that
lie closest together and measures all by the mean and covariance of those. It
is refined in concentration steps; each is one aggregation over all documents, so
a group of any size costs a few numbers a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagelake.llm.fingerprints import SEPARATOR, line_spans, repeated, span_fingerprints, windows, within, word_spans
from engagelake.llm.tables import per_block, saved

GROUP = ["lang", "source"]
FEATURES = ["word_length", "symbols", "repeated_lines", "repeated_words"]
#: The least spread that counts, on each feature's scale; many groups have none at all.
LEAST_SPREAD = [0.05, 0.05, 0.3, 0.3]
STEPS = 3
#: How many documents' weight a source's language has in the source's estimates.
PRIOR = 100.0
CLOSEST = 0.75
TAIL = 1e-5
SCHEMA = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])


def _statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, object]:
    texts = len(offsets) - 1
    starts, ends, text = word_spans(data, offsets)
    at, grams = windows(span_fingerprints(data, starts, ends), text, 3)
    many = at[repeated(within(grams, text[at]))[0]]
    in_repeat = np.zeros(len(starts), bool)
    for step in range(3):
        in_repeat[many + step] = True
    line_start, line_end, line_text = line_spans(data, offsets)
    worded = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end, line_text = line_start[worded], line_end[worded], line_text[worded]
    later = repeated(within(span_fingerprints(data, line_start, line_end), line_text))[1]
    return {
        "n_words": np.bincount(text, minlength=texts),
        "word_chars": _per_text(~SEPARATOR[data] & (data & 0xC0 != 0x80), offsets),
        "n_symbols": _per_text(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_text[later], minlength=texts),
        "n_repeat_words": np.bincount(text[in_repeat], minlength=texts),
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text: words, their characters, symbols, repeated lines and repeated words."""
    return per_block(docs, "text", ["doc_id", *GROUP], SCHEMA, _statistics)


def _features() -> list[Column]:
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log(F.greatest("word_chars", F.lit(1)) / words).alias("word_length"),
        F.sqrt(F.col("n_symbols") / words).alias("symbols"),
        F.sqrt(F.col("n_dup_lines") / F.sqrt(words)).alias("repeated_lines"),
        F.sqrt(F.col("n_repeat_words") / words).alias("repeated_words"),
    ]


K = len(FEATURES)
PAIRS = [(i, j) for i in range(K) for j in range(i, K)]
#: What is summed over a group, as SQL.
MOMENTS = {"n": "1.0D"} | {f"s{i}": FEATURES[i] for i in range(K)} | {f"p{i}{j}": f"{FEATURES[i]} * {FEATURES[j]}" for i, j in PAIRS}


def _invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mean and inverse covariance from the sums of each group; one row a group."""
    for frame in batches:
        out = []
        for r in frame.to_dict("records"):
            mean = np.array([r[f"s{i}"] for i in range(K)]) / r["n"]
            cov = np.diag(np.square(LEAST_SPREAD))
            for i, j in PAIRS:
                spread = r[f"p{i}{j}"] / r["n"] - mean[i] * mean[j]
                cov[i, j] += spread
                cov[j, i] = cov[i, j]
            out.append((r["lang"], r["source"], mean.tolist(), np.linalg.inv(cov).ravel().tolist()))
        yield pd.DataFrame(out, columns=[*GROUP, "mean", "inverse"])


def _estimates(rows: DataFrame) -> DataFrame:
    """Mean and inverse covariance by group. Sources with few documents lean on their language as a whole."""
    language = Window.partitionBy("lang")
    sums = rows.groupBy(*GROUP).agg(*[F.expr(f"sum({x})").alias(name) for name, x in MOMENTS.items()])
    whole = F.sum("n").over(language)
    leaning = sums.select(*GROUP, *[(F.col(x) + PRIOR * F.sum(x).over(language) / whole).alias(x) for x in MOMENTS])
    return leaning.mapInPandas(_invert, "lang string, source string, mean array<double>, inverse array<double>")


def _distance() -> Column:
    off = [F.col(x) - F.col("mean")[i] for i, x in enumerate(FEATURES)]
    return F.greatest(F.lit(0.0), sum((off[i] * off[j] * F.col("inverse")[i * K + j] for i in range(K) for j in range(K)), F.lit(0.0)))


def chi_square(p: float, k: int) -> float:
    """Quantile of the chi-square distribution by Wilson and Hilferty's cube approximation."""
    return k * (1 - 2 / (9 * k) + NormalDist().inv_cdf(p) * (2 / (9 * k)) ** 0.5) ** 3


def _with(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join group parameters; a null language or source is a group of its own."""
    groups = groups.select(F.struct(*GROUP).alias("__group"), *[c for c in groups.columns if c not in GROUP])
    return rows.withColumn("__group", F.struct(*GROUP)).join(groups, "__group", "left").drop("__group")


def outlier_distances(rows: DataFrame, steps: int = STEPS) -> DataFrame:
    """Add each row's squared robust distance from its group, scaled so that its median is that of normal data.

    ``rows`` has the group columns and the features. It starts from the group's
    medians and then repeats: take the share CLOSEST of the group that is nearest,
    and estimate again from those rows alone.
    """
    quantile = lambda column, share: F.percentile_approx(column, share, 10_000)
    middle = rows.groupBy(*GROUP).agg(F.array(*[quantile(x, 0.5) for x in FEATURES]).alias("mean"))
    sizes = rows.groupBy(*GROUP).agg(F.array(*[quantile(x, [0.16, 0.84]) for x in FEATURES]).alias("spread"))
    width = [F.pow((F.col("spread")[i][1] - F.col("spread")[i][0]) / 2, 2) + LEAST_SPREAD[i] ** 2 for i in range(K)]
    inverse = F.array(*[1 / width[i] if i == j else F.lit(0.0) for i in range(K) for j in range(K)])
    groups = saved(_with(middle, sizes).select(*GROUP, "mean", inverse.alias("inverse")), "outlier_groups")
    for _ in range(steps):
        measured = _with(rows, groups).withColumn("distance", _distance()).drop("mean", "inverse")
        near = measured.groupBy(*GROUP).agg(quantile("distance", CLOSEST).alias("reach"))
        groups = saved(_estimates(_with(measured, near).where("distance <= reach")), "outlier_groups")
    measured = _with(rows, groups).withColumn("distance", _distance()).drop("mean", "inverse")
    scale = measured.groupBy(*GROUP).agg(F.greatest(quantile("distance", 0.5) / chi_square(0.5, K), F.lit(1.0)).alias("scale"))
    return _with(measured, scale).withColumn("distance", F.col("distance") / F.col("scale")).drop("scale")


def quality_rules(docs: DataFrame, tail: float = TAIL) -> DataFrame:
    """Judge every text: counts, ``base_failed``, ``kept`` and the robust ``distance``.

    Too short or repetitive texts fail the base rules: fewer than 50 words, or
    more than half of the words in repeated three-word windows. The others are
    kept unless their statistics lie further out than a share ``tail`` of normal
    data would. Null and empty texts have no words and fail. Repeated rows and
    null ids keep their own rows; a null language or source is a group of its own.
    """
    counted = saved(text_statistics(docs), "text_statistics").withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    passed = counted.where(~F.col("base_failed"))
    judged = outlier_distances(passed.select("*", *_features())).drop(*FEATURES)
    failed = counted.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    kept = ~F.col("base_failed") & (F.col("distance") <= chi_square(1 - tail, K))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.unionByName(failed).select(*columns, kept.alias("kept"), "distance")
