"""Keeping one copy of lines that many documents share, exactly or nearly.

Lines are compared by their words, without case, digits or punctuation; a line
without letters is compared as it is, except for spaces. Equal lines of any length
are copies. Lines of about ten characters and more can also be nearly equal. A short line is
cut into one piece more than the edits it may have, so one piece stays whole
(pigeonhole blocks). Long lines that are similar share many of their runs of twelve letters,
so some of those with the smallest hashes are likely to be the same (MinHash). Lines
that share a piece or such a run are candidates. A sketch of 256 bits for each line rules
most of them out, and an edit distance settles the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagelake.llm.edit_distance import within_edits
from engagelake.llm.fingerprints import LOWER, NO_LETTER, SEPARATOR, line_spans, mix, sequence_fingerprints, span_fingerprints, word_spans
from engagelake.llm.linking import inverted_lists, linked_groups
from engagelake.llm.tables import broadcast_if_small, discard, per_block, saved, set_aside, text_key

PERCENT = 90
#: Lines of up to SHORT characters are found by pieces, those from LONG on by runs. Two similar lines are both short or both long.
SHORT, LONG = 44, 40
RUN, KEYS = 12, 14
#: How wide a class is: of places, as a share of the line; of lengths, as a factor's logarithm.
PLACES, LENGTHS = 0.25, 0.5
#: How many lines' places may be sent to all tasks at once, at 16 bytes each.
PLACES_SENT = 4_000_000
#: The sketch of a long line: for each of PARTS groups of its runs of GRAM letters, four bits of the least hash.
GRAM, PARTS = 5, 64
#: Describing lines takes about a hundred times a block's bytes.
LINE_BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15
BITS = ("b0", "b1", "b2", "b3")
_FACTORS = mix(np.arange(1, GRAM + 1)) | np.uint64(1)


def _spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """start, start + 1, ... for each start, one after another, and where each begins."""
    first = np.cumsum(counts) - counts
    return np.repeat(starts - first, counts) + np.arange(counts.sum()), first


def _run_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Up to KEYS keys for each span, and the span of each: its runs of RUN bytes with the least hashes, with the classes of the run's place and the span's length.

    The borders between classes differ from run to run, so a small change moves few keys over one.
    """
    counts = ends - starts - RUN + 1
    at, first = _spread(starts, counts)
    padded = np.append(data, np.zeros(RUN, np.uint8))
    low, high = (np.ndarray(len(data), "<u8", padded[k:], strides=(1,)) for k in (0, RUN - 8))
    runs = mix(low * np.uint64(_BASE) ^ high)[at]
    # The least ones are nearly always among these, and only these are sorted.
    few = np.flatnonzero(runs <= np.repeat((np.minimum(1, 3 * KEYS / counts) * (2.0**64 - 4096)).astype(np.uint64), counts))
    span = np.searchsorted(first, few, side="right") - 1
    order = np.lexsort((runs[few], span))
    few, span = few[order], span[order]
    new = np.ones(len(few), bool)
    new[1:] = (runs[few[1:]] != runs[few[:-1]]) | (span[1:] != span[:-1])
    few, span = few[new], span[new]
    least = np.arange(len(few)) - np.searchsorted(span, span) < KEYS
    few, span = few[least], span[least]
    runs = runs[few]
    shifts = [(runs >> np.uint64(k) & np.uint64(0xFFFF)) / 65536 for k in (0, 16)]
    near = np.floor((few - first[span]) / counts[span] / PLACES + shifts[0]).astype(np.uint64)
    about = np.floor(np.log((ends - starts)[span]) / LENGTHS + shifts[1]).astype(np.uint64)
    return mix(runs + near * np.uint64(1 << 32) + about), span


def _piece_keys(letters: np.ndarray, percent: int) -> np.ndarray:
    """Keys of lines with one length, a row of ``letters`` each; two lines within the edits allowed share one.

    The longer line of a pair, of n characters with room for e edits, is cut into e + 1
    pieces. One piece at least stands unedited in the other line, with no more edits
    before it than there are pieces, and likewise after it; that limits its place.
    """
    powers = np.multiply.accumulate(np.full(SHORT, _BASE, np.uint64))
    size, keys = letters.shape[1], []
    for longer in range(size, SHORT + 1):
        edits = longer * (100 - percent) // 100
        if not edits or longer - size > edits:
            continue
        cuts = [longer * i // (edits + 1) for i in range(edits + 2)]
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            for moved in range(-i, i + 1):
                if abs(size - longer - moved) <= edits - i and a + moved >= 0 and b + moved <= size:
                    text = (letters[:, a + moved : b + moved] * powers[: b - a]).sum(axis=1, dtype=np.uint64)
                    keys.append(mix(text + np.uint64(longer << 8 | i)))
    return np.stack(keys, axis=1)


def _parities(letters: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """256 bits for each line: whether it has an even or odd number of the letter pairs of each kind. An edit changes four at most."""
    at, first = _spread(begin, end - begin - 1)
    kind = mix(mix(letters[at]) + letters[at + 1]) >> np.uint64(56)
    one, word = np.uint64(1) << (kind & np.uint64(63)), kind >> np.uint64(6)
    return np.stack([np.bitwise_xor.reduceat(np.where(word == k, one, np.uint64(0)), first) for k in range(len(BITS))], axis=1)


def _least_hashes(letters: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """256 bits for each line: four of the least hash in each of PARTS groups of its runs. Like lines agree in many groups."""
    table = np.full(len(begin) * PARTS, 0xFFFFFFFF, np.uint32)
    at, _ = _spread(begin, end - begin - GRAM + 1)
    runs = mix(sum(letters[at + i] * _FACTORS[i] for i in range(GRAM)))
    group = np.repeat(np.arange(len(begin)) * PARTS, end - begin - GRAM + 1) + (runs >> np.uint64(58)).astype(np.int64)
    np.minimum.at(table, group, runs.astype(np.uint32))
    four = (mix(table) >> np.uint64(60)).reshape(len(begin), len(BITS), 16)
    return (four << np.arange(0, 64, 4, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)


def _least_agreement(percent: int) -> int:
    """In how many groups two long lines agree at least, if ``percent`` percent of their letters are the same.

    With edits at random places hardly any pair agrees in fewer, but for lines that mostly
    repeat themselves: each edit gives those runs that they did not have.
    """
    whole = (percent / 100) ** GRAM
    chance = (1 + 15 * whole / (2 - whole)) / 16
    return int(PARTS * chance - 3.3 * (PARTS * chance * (1 - chance)) ** 0.5)


def may_be_alike(x: str, y: str, percent: int) -> Column:
    """Whether the sketches of rows x and y, with ``about`` characters each, leave room for the similarity."""
    apart = [f"({x}.{b} ^ {y}.{b})" for b in BITS]
    changed = " + ".join(f"bit_count({b})" for b in apart)
    halves = [f"({b} | shiftright({b}, 1))" for b in apart]
    differ = " + ".join(f"bit_count(({b} | shiftright({b}, 2)) & {0x1111111111111111}L)" for b in halves)
    shorter, longer = f"least({x}.about, {y}.about)", f"greatest({x}.about, {y}.about)"
    short = f"{changed} <= 4 * floor({longer} * {100 - percent} / 100)"
    return F.expr(f"case when {longer} <= {SHORT} then {short} when {shorter} > {SHORT} then {differ} <= {PARTS - _least_agreement(percent)} else true end")


def _letters(spaced: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The characters of ``spaced`` as numbers, and where each line begins and ends among them."""
    lead = np.flatnonzero(spaced & 0xC0 != 0x80)
    letters, padded = spaced[lead].astype(np.uint64), np.append(spaced, np.zeros(3, np.uint8))
    wide = np.flatnonzero(np.diff(lead, append=len(spaced)) > 1)
    for k in range(1, 4):  # the further bytes of each character
        byte = padded[lead[wide] + k]
        more = byte & 0xC0 == 0x80
        wide, byte = wide[more], byte[more]
        letters[wide] = letters[wide] << np.uint64(8) | byte
    return letters, np.searchsorted(lead, begin), np.searchsorted(lead, end)


def _sketches(spaced: np.ndarray, begin: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The sketch of each line of ``wanted``; the others have zeros."""
    letters, first, last = _letters(spaced, begin, end)
    bits = np.zeros((len(begin), len(BITS)), np.uint64)
    for own, sketch in ((last - first <= SHORT, _parities), (last - first > SHORT, _least_hashes)):
        own = np.flatnonzero(wanted & own & (last - first > 1))
        if len(own):
            bits[own] = sketch(letters, first[own], last[own])
    return bits.view(np.int64)


def _search_keys(spaced: np.ndarray, begin: np.ndarray, end: np.ndarray, wanted: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of the lines of ``wanted``, and which line each belongs to.

    48 bits of a key are enough: lines that share one by chance are told apart later.
    """
    letters, first, last = _letters(spaced, begin, end)
    length, rows, keys = last - first, [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    long = np.flatnonzero(wanted & (length >= LONG))
    if len(long):
        found, of = _run_keys(spaced, begin[long], end[long])
        rows.append(long[of])
        keys.append(found)
    short = wanted & (length <= SHORT) & ((length + 1) * (100 - percent) >= 100)
    for size in np.unique(length[short]).tolist():
        own = np.flatnonzero(short & (length == size))
        found = _piece_keys(mix(letters[first[own][:, None] + np.arange(size)]), percent)
        rows.append(np.repeat(own, found.shape[1]))
        keys.append(found.ravel())
    return (np.concatenate(keys) & np.uint64(0xFFFFFFFFFFFF0000)).view(np.int64), np.concatenate(rows)


def _describe(data: np.ndarray, offsets: np.ndarray, percent: int | None = None) -> dict[str, object]:
    """Number, fingerprint, length and sketch of each line that is not blank, or with ``percent`` its search keys.

    Of lines that a block repeats, only the first has a sketch and keys.
    """
    line_start, _, _ = line_spans(data, offsets)
    letter = ~NO_LETTER[data]
    lettered = np.logical_or.reduceat(letter, line_start) if len(line_start) else np.zeros(0, bool)
    dropped = ~letter
    dropped[len(data) - int(np.diff(line_start, append=len(data)).sum()) :] &= np.repeat(lettered, np.diff(line_start, append=len(data)))
    plain = np.where(dropped | SEPARATOR[data], np.uint8(0x20), LOWER[data])
    starts, ends, text = word_spans(plain, offsets)
    newlines = np.concatenate([[0], np.cumsum(data == 0x0A)])
    line = np.searchsorted(line_start, starts, side="right") - 1
    first = np.flatnonzero(np.diff(line, prepend=-1))
    last = np.append(first, len(starts))[1:]
    prints = sequence_fingerprints(span_fingerprints(plain, starts, ends), first, last)

    kept = plain != 0x20
    kept[ends[ends < len(data)]] = True  # one space after each word
    place, spaced = np.cumsum(kept) - 1, plain[kept]
    begin, end = place[starts[first]], place[ends[last - 1] - 1] + 1
    characters = np.concatenate([[0], np.cumsum(spaced & 0xC0 != 0x80)])
    length = characters[end] - characters[begin]
    fresh = np.zeros(len(prints), bool)
    fresh[np.unique(prints, return_index=True)[1]] = True
    number = newlines[starts[first]] - newlines[offsets[text[first]]]
    fresh &= lettered[line[first]]
    if percent is not None:
        keys, of = _search_keys(spaced, begin, end, fresh, percent)
        return {"row": text[first][of], "gram": keys, "set": prints[of].view(np.int64), "about": length[of]}
    own = {"row": text[first], "line": number.astype(np.int32), "print": prints.view(np.int64), "length": length}
    return own | dict(zip(BITS, _sketches(spaced, begin, end, fresh).T.copy()))


def _verified(pairs: DataFrame, docs: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of line fingerprints whose lines are alike by edit distance."""
    wanted = pairs.selectExpr("a print").union(pairs.selectExpr("b print")).distinct()
    holders = distinct.join(wanted, "print").select(F.struct("first.id", "first.hash").alias("key"), F.struct("first.line", "print").alias("line"))
    holders = broadcast_if_small(saved(holders.groupBy("key").agg(F.collect_set("line").alias("lines")), "line_holders"), PLACES_SENT, "lines")
    texts = docs.select(text_key().alias("key"), "text").join(holders, "key")
    found = texts.select(F.split("text", "\n").alias("all"), F.explode("lines").alias("line"))
    plain = F.trim(F.regexp_replace(F.lower(F.col("all")[F.col("line.line")]), r"[\x00-\x60\x7b-\x7f]+", " "))
    lines = saved(found.select("line.print", plain.alias("words")).groupBy("print").agg(F.first("words").alias("words")), "candidate_lines")
    both = pairs.join(lines.selectExpr("print a", "words x"), "a").join(lines.selectExpr("print b", "words y"), "b")

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            xs, ys = batch.column("x").to_pylist(), batch.column("y").to_pylist()
            most = np.array([max(len(x), len(y)) * (100 - percent) // 100 for x, y in zip(xs, ys, strict=True)], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(within_edits(xs, ys, most)))

    return both.select("a", "b", "x", "y").mapInArrow(alike, "a long, b long")


def repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Lines to leave out, as ``key`` of the text and packed line numbers."""
    # Keys take far more room than lines, so they go straight into the lists, before any other table takes room.
    rows = per_block(docs, "text", [], "gram long, set long, about long", lambda data, offsets: _describe(data, offsets, percent), limit=LINE_BLOCK)
    lists = inverted_lists(rows, order="about")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    schema = f"doc_id long, hash long, line int, print long, length long, {' long, '.join(BITS)} long"
    lines = saved(per_block(keyed, "text", ["doc_id", "hash"], schema, _describe, limit=LINE_BLOCK), "lines")
    place = F.struct(F.col("doc_id").alias("id"), "hash", "line")
    bits = [F.bit_or(b).alias(b) for b in BITS]  # zero where a block had the line before
    distinct = saved(lines.groupBy("print").agg(F.min(place).alias("first"), F.count("*").alias("n"), F.first("length").alias("length"), *bits), "distinct_lines")

    def possible(x: str, y: str) -> Column:
        return may_be_alike(x, y, percent)

    about = distinct.select("print", F.col("length").alias("about"), *BITS)

    def verify(pairs: DataFrame) -> DataFrame:
        both = pairs.join(about.alias("x"), F.col("a") == F.col("x.print")).join(about.alias("y"), F.col("b") == F.col("y.print"))
        return _verified(saved(both.where(possible("x", "y")).select("a", "b"), "possible_links"), docs, distinct, percent)

    groups = linked_groups(
        lists,
        close=lambda a, b: 100 * F.least(a, b) >= percent * F.greatest(a, b),
        enough=lambda met, a, b: met > 0,
        verify=verify,
        details=distinct.select(F.col("print").alias("set"), *BITS),
        possible=possible,
        first_links=2,
        first_met=3,
    )
    several = distinct.join(groups.selectExpr("node print", "component"), "print", "left").where("n > 1 or component is not null")
    several = several.select("print", "first", F.coalesce("component", "print").alias("group"))
    kept = several.groupBy("group").agg(F.min("first").alias("kept"))
    several = broadcast_if_small(saved(several.join(kept, "group").select("print", "kept"), "repeated_lines"))
    gone = lines.withColumn("place", place).join(several, "print").where("place <> kept")
    gone = saved(gone.groupBy(F.struct("place.id", "place.hash").alias("key")).agg(F.collect_set("line").alias("gone")), "lines_to_drop")
    discard(lines, distinct)
    return gone


def drop_repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Keep one occurrence of each group of like lines in the whole corpus.

    Returns the columns of ``docs`` with the shorter ``text``, and n_lines and
    n_removed. The occurrence in the smallest doc_id stays, or in a row with a null
    id if there is one. Blank lines always stay. Two lines are alike when
    ``percent`` percent of their letters need no edit. Null
    and empty texts come back as they are. Repeated rows count as one document
    and lose the same lines. Any other columns are carried along.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, removed = [], [], []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("__gone").to_pylist(), strict=True):
                lines = [] if text is None else text.split("\n")
                drop = set(gone or ())
                texts.append("\n".join(x for i, x in enumerate(lines) if i not in drop) if drop else text)
                total.append(len(lines))
                removed.append(len(drop))
            columns = {n: batch.column(n) for n in batch.schema.names if n != "__gone"} | {"text": pa.array(texts, batch.schema.field("text").type)}
            yield pa.RecordBatch.from_pydict(columns | {"n_lines": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    own = docs.drop("n_lines", "n_removed")
    gone = broadcast_if_small(repeated_lines(docs, percent), PLACES_SENT, "gone").withColumnRenamed("gone", "__gone").withColumnRenamed("key", "__key")
    marked = own.withColumn("__key", text_key()).join(gone, "__key", "left").drop("__key")
    schema = own.schema.add("n_lines", "long").add("n_removed", "long")
    return marked.mapInArrow(cut, schema)


def with_lines_once(docs: DataFrame) -> DataFrame:
    """Documents without the lines that another one keeps; those left without any word go.

    All columns stay; ``n_chars``, if there is one, counts the text that is left.
    """
    kept = drop_repeated_lines(set_aside(docs, ["doc_id", "text"])).where(r"n_removed = 0 or rlike(text, '[^\\x20\\x09-\\x0D]')")
    columns = {c: F.col(c if c in ("doc_id", "text") else f"others.`{c}`") for c in docs.columns}
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, length).otherwise(columns["n_chars"])
    return kept.select(*[value.alias(c) for c, value in columns.items()])
