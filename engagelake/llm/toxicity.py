"""A convolutional toxicity classifier that learns from all labelled texts and scores whole texts.

Words are hashed to embeddings. Filters of several widths slide over them, each keeps
its strongest response anywhere in the text, and a logistic layer weighs those. So
a few abusive words count the same in a short text and in a very long one.

Texts are dealt to groups. The first group gives the filters their shape; then, a few
times over, all groups go on from the same classifier at once and their results are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelake.llm.fingerprints import plain_words
from engagelake.llm.tables import broadcast_if_small, per_block, saved, set_aside

BUCKETS = 1 << 20
WIDTHS = (1, 2, 3)
DIMENSIONS = 8
FILTERS = 8
EPOCHS = 6
BATCH = 64
RATE = 0.02
#: A bucket has an embedding if its words occur in so many training texts.
LEAST_TEXTS = 4
#: How many texts a group has about, and how often the groups' results are averaged.
GROUP_TEXTS = 8192
ROUNDS = 3
CUTOFF = 0.7
#: Languages with fewer validation texts, or fewer toxic ones, use the common threshold.
LEAST_VALIDATION, LEAST_TOXIC = 200, 20
#: Thresholds are found to one part in BINS of a logit.
BINS = 256
#: Averages are summed as whole numbers of 1 / UNIT, so their order doesn't matter.
UNIT = 1 << 24


def _hashed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words, text = plain_words(data, offsets)
    return (words & np.uint64(BUCKETS - 1)).astype(np.int32), np.searchsorted(text, np.arange(len(offsets)))


@dataclass
class Classifier:
    """Embeddings, filters and output weights. Row 0 of the embeddings is for unknown words and stays zero."""

    rows: np.ndarray  # the embedding row of each bucket
    parts: dict[str, np.ndarray]
    scale: float = 1.0
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def start(cls, known: np.ndarray, seed: int = 7) -> Classifier:
        """An untrained classifier with embeddings for the ``known`` buckets."""
        random = np.random.default_rng(seed)
        rows = np.zeros(BUCKETS, np.int32)
        rows[known] = np.arange(1, len(known) + 1)
        parts = {"embedding": random.normal(0, 0.3, (len(known) + 1, DIMENSIONS)), "weights": random.normal(0, 0.3, len(WIDTHS) * FILTERS), "bias": np.array([-1.0])}
        parts |= {f"filter{w}": random.normal(0, 0.5 / w**0.5, (w, DIMENSIONS, FILTERS)) for w in WIDTHS}
        parts["embedding"][0] = 0
        return cls(rows, {k: v.astype(np.float32) for k, v in parts.items()})

    def pooled(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's strongest response to each filter (0 at least), and the word where it begins (-1: none)."""
        texts = len(bounds) - 1
        best, where = np.zeros((texts, len(WIDTHS) * FILTERS), np.float32), np.full((texts, len(WIDTHS) * FILTERS), -1)
        filled = np.flatnonzero(np.diff(bounds))
        if not len(filled):
            return best, where
        vectors = self.parts["embedding"][ids]
        for i, width in enumerate(WIDTHS):
            response = np.zeros((len(ids), FILTERS), np.float32)
            for step in range(width):
                response[: len(ids) - step] += vectors[step:] @ self.parts[f"filter{width}"][step]
            for step in range(1, width):  # windows that would run into the next text
                response[np.maximum(bounds[filled + 1] - step, bounds[filled])] = 0
            top = np.maximum.reduceat(response, bounds[filled], axis=0)
            own = slice(i * FILTERS, (i + 1) * FILTERS)
            best[filled, own] = np.maximum(top, 0)
            if texts <= BATCH:  # only training asks where
                for t, row in zip(filled.tolist(), top, strict=True):
                    at = response[bounds[t] : bounds[t + 1]].argmax(axis=0) + bounds[t]
                    where[t, own] = np.where(row > 0, at, -1)
        return best, where

    def logits(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return self.pooled(ids, bounds)[0] @ self.parts["weights"] + self.parts["bias"][0]

    def scores(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(ids, bounds) + self.shift, -30, 30)))

    def gradients(self, ids: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        best, where = self.pooled(ids, bounds)
        error = (1 / (1 + np.exp(-(best @ self.parts["weights"] + self.parts["bias"][0]))) - toxic) / len(toxic)
        out = {k: np.zeros_like(v) for k, v in self.parts.items()}
        out["weights"], out["bias"] = best.T @ error, np.array([error.sum()])
        back = error[:, None] * self.parts["weights"]
        for i, width in enumerate(WIDTHS):
            filters = self.parts[f"filter{width}"]
            text, unit = np.nonzero(where[:, i * FILTERS : (i + 1) * FILTERS] >= 0)
            at, flow = where[text, i * FILTERS + unit], back[text, i * FILTERS + unit]
            for step in range(width):
                inside = at + step < bounds[text + 1]
                word, u, f = ids[np.where(inside, at + step, 0)], unit, flow * inside
                np.add.at(out[f"filter{width}"][step].T, u, f[:, None] * self.parts["embedding"][word])
                np.add.at(out["embedding"], word, f[:, None] * filters[step].T[u])
        out["embedding"][0] = 0
        return out


def _batch(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([*texts, np.zeros(0, np.int32)]), np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)


def _best_threshold(bins: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> float:
    """The logit above which texts are best called toxic (highest F1), halfway to the next bin below."""
    order = np.argsort(-bins)
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(texts[order]) + max(1, toxic.sum()))
    k = int(f1.argmax())
    below = bins[order][k + 1] + 1 if k + 1 < len(order) else bins[order][k]
    return float(bins[order][k] + below) / 2 / BINS


def _learn(model: Classifier, texts: list[np.ndarray], toxic: np.ndarray, epochs: int, seed: int) -> None:
    """Fit the classifier to texts of embedding rows, in small batches (Adam)."""
    random = np.random.default_rng(seed)
    first, second = ({k: np.zeros_like(v) for k, v in model.parts.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            chosen = order[at : at + BATCH]
            step += 1
            for k, g in model.gradients(*_batch([texts[i] for i in chosen]), toxic[chosen]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                move = (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
                model.parts[k] -= (RATE * (move + 0.01 * model.parts[k])).astype(np.float32)


def _texts(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.int32) for x in rows.column("words")]


_SHARED = ("weights", "bias", *[f"filter{w}" for w in WIDTHS])
_VALUES = [f"v{i}" for i in range(DIMENSIONS)]


def _averaged(texts: DataFrame, model: Classifier, epochs: int, seed: int) -> Classifier:
    """Let each group of texts go on from ``model`` by itself, and average what they changed by their numbers of texts."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def learn(rows: pa.Table) -> pa.Table:
        rows, start = rows.sort_by("doc_id"), shared.value
        words = [start.rows[t] for t in _texts(rows)]
        own, at = np.unique(np.concatenate([np.zeros(1, np.int32), *words]), return_inverse=True)
        cuts = np.cumsum([1, *map(len, words)])
        local = replace(start, parts={k: v[own] if k == "embedding" else v.copy() for k, v in start.parts.items()})
        _learn(local, [at[a:b] for a, b in zip(cuts, cuts[1:])], rows.column("toxic").to_numpy().astype(float), epochs, seed)
        common = np.concatenate([local.parts[k].ravel() for k in _SHARED])
        common = np.pad(common, (0, -len(common) % DIMENSIONS)).reshape(-1, DIMENSIONS)
        values = np.concatenate([common, local.parts["embedding"]]).astype(float)
        place = np.concatenate([-1 - np.arange(len(common)), own])
        whole = np.rint(values * UNIT).astype(np.int64) * len(words)
        return pa.table({"place": place, "n": np.full(len(place), len(words))} | dict(zip(_VALUES, whole.T.copy())))

    changed = texts.groupBy("part").applyInArrow(learn, f"place long, n long, {' long, '.join(_VALUES)} long")
    means = [(F.sum(v) / F.sum("n") / UNIT).cast("float").alias(v) for v in _VALUES]
    found = changed.groupBy("place").agg(*means).toArrow().sort_by("place")
    place, values = found.column("place").to_numpy(), np.stack([found.column(v).to_numpy() for v in _VALUES], axis=1)
    parts, common, first = dict(model.parts), values[place < 0][::-1].ravel(), 0
    for k in _SHARED:
        parts[k] = common[first : first + parts[k].size].reshape(parts[k].shape)
        first += parts[k].size
    parts["embedding"] = parts["embedding"].copy()
    parts["embedding"][place[place >= 0]] = values[place >= 0]
    return replace(model, parts=parts)


def _calibrated(texts: DataFrame, model: Classifier) -> Classifier:
    """Shift scores so that the best common threshold is CUTOFF; each language with enough texts then gets its own."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bounds = _batch(_texts(batch))
            bins = np.floor(shared.value.logits(shared.value.rows[ids], bounds) * BINS).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "toxic": batch.column("toxic"), "bin": pa.array(bins)})

    binned = texts.select("lang", "toxic", "words").mapInArrow(place, "lang string, toxic int, bin long")
    sums = [F.count("*").alias("n"), F.sum("toxic").alias("toxic")]
    binned = saved(binned.groupBy("lang", "bin").agg(*sums), "toxicity_bins")

    def threshold(rows: pa.Table) -> float:
        return _best_threshold(*[rows.column(c).to_numpy() for c in ("bin", "n", "toxic")])

    sums[0] = F.sum("n").alias("n")
    everything = binned.groupBy("bin").agg(*sums).toArrow()
    if not sum(everything.column("toxic").to_pylist()):
        return model
    model = replace(model, shift=float(np.log(CUTOFF / (1 - CUTOFF)) - threshold(everything)))
    enough = binned.where("lang is not null").groupBy("lang").agg(*sums).where((F.col("n") >= LEAST_VALIDATION) & (F.col("toxic") >= LEAST_TOXIC))
    own = binned.join(enough.select("lang"), "lang", "left_semi").toArrow()
    for lang in own.column("lang").unique().to_pylist():
        cut = threshold(own.filter(pa.compute.equal(own.column("lang"), lang)))
        model.thresholds[lang] = float(1 / (1 + np.exp(-(cut + model.shift))))
    return model


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document with a label, as word buckets; ``held`` marks the quarter that thresholds come from."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    both = docs.select("doc_id", "text", "lang").join(broadcast_if_small(saved(known, "known_labels")), "doc_id")

    def buckets(data: np.ndarray, offsets: np.ndarray) -> dict[str, object]:
        ids, bounds = _hashed(data, offsets)
        return {"words": pa.array([ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())}

    rows = per_block(both, "text", ["doc_id", "toxic", "lang"], "doc_id long, toxic int, lang string, words binary", buckets)
    return saved(rows.withColumn("held", F.expr("pmod(xxhash64(doc_id), 4) = 0")), "labelled_texts")


def _known_buckets(texts: DataFrame) -> np.ndarray:
    """Buckets whose words occur in LEAST_TEXTS texts or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in _texts(batch):
                seen[np.unique(text)] += 1
        own = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(own), "n": pa.array(seen[own])})

    counted = texts.select("words").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    return np.sort(counted.where(F.col("n") >= LEAST_TEXTS).select("bucket").toArrow().column("bucket").to_numpy())


def train(texts: DataFrame, seed: int = 7) -> Classifier:
    """Fit on three quarters of the labelled texts and set the thresholds by the others."""
    fit = texts.where("not held")
    n = fit.count()
    if not n:
        return Classifier.start(np.zeros(0, np.int64), seed)
    groups = -(-n // GROUP_TEXTS)
    fit = fit.withColumn("part", F.expr(f"pmod(xxhash64(doc_id, 1), {groups})"))
    model = Classifier.start(_known_buckets(fit), seed)
    epochs = min(60, max(EPOCHS, -(-400 * BATCH // min(n, GROUP_TEXTS))))
    model = _averaged(fit.where("part = 0"), model, epochs, seed)
    for step in range(ROUNDS if groups > 1 else 0):
        model = _averaged(fit, model, 1, seed + step + 1)
    check = texts.where("held")
    return _calibrated(texts if check.where("toxic > 0").isEmpty() else check, model)


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add to every document its ``score``, ``predicted`` and ``rejected``; the other columns stay.

    The score sees the whole text alone, and ``predicted`` is 1 from CUTOFF up.
    ``rejected`` applies the threshold of the document's language. A null or empty
    text gets the score of no evidence. Repeated rows and null ids keep their own rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(data: np.ndarray, offsets: np.ndarray) -> dict[str, object]:
        ids, bounds = _hashed(data, offsets)
        return {"score": shared.value.scores(shared.value.rows[ids], bounds).astype(float)}

    docs = docs.drop("score", "predicted", "rejected")
    scored = per_block(docs, "text", docs.columns, docs.schema.add("score", "double"), score)
    threshold = F.lit(CUTOFF)
    for lang, value in sorted(model.thresholds.items()):
        threshold = F.when(F.col("lang") == lang, value).otherwise(threshold)
    return scored.withColumns({"predicted": (F.col("score") >= CUTOFF).cast("int"), "rejected": F.col("score") >= threshold})


def without_toxic(docs: DataFrame, model: Classifier) -> DataFrame:
    """The documents that aren't rejected, with all their columns as they were, also those named like a score."""
    kept = score_toxicity(set_aside(docs, ["text", "lang"]), model).where("not rejected")
    return kept.select(*[F.col(c if c in ("text", "lang") else f"others.`{c}`").alias(c) for c in docs.columns])
