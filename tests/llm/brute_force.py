"""Plain Python versions of the corpus operators, for small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def grams(text, size=5):
    own = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
    return {tuple(own)} if 0 < len(own) < size else {tuple(own[i : i + size]) for i in range(len(own) - size + 1)}


def near_groups(rows):
    sets = [grams(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and 100 * len(x & y) >= 80 * len(x | y):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc, _), g in zip(rows, group, strict=True):
        if doc is not None:
            least[g] = min(doc, least.get(g, doc))
    return [(doc, len(s), least.get(g) if s else doc) for (doc, _), s, g in zip(rows, sets, group, strict=True)]


def unrepeated(rows, size=35):
    texts = [words(t) for _, t in rows]
    seen = Counter(tuple(w[i : i + size]) for w in texts for i in range(len(w) - size + 1))
    out = []
    for (doc, _), w in zip(rows, texts, strict=True):
        gone = {k for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for k in range(i, i + size)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((doc, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def statistics(text):
    w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
    seen = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    repeated = {k for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for k in range(i, i + 3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def _valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(x) <= 255 for x in match.split("."))
    if kind == "card":
        total = sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def personal_spans(text):
    found = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(FORMS.items()) for m in re.finditer(p, text or "") if _valid(k, m[0])]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


def periodic_runs(words, least=12):
    """(start, length, smallest period) of every run, by comparing the words at each distance."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = q
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - q]:
                j += 1
            if j - i + q >= max(least, 2 * q):
                found.setdefault((i - q, j - i + q), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def variants(texts):
    """(word, form, root, n, n_near, form_n) by comparing all words with all."""
    uses = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    uses = {w: n for w, n in uses.items() if len(w) >= 5 and n >= 3}
    shorter = {w: {w[:i] + w[i + 1 :] for i in range(len(w))} for w in uses}

    def near(a, b):
        replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
        return replaced or a in shorter[b] or b in shorter[a]

    form, count = {}, {}
    for w in uses:
        close = [v for v in uses if v != w and near(v, w)]
        best = min(close, key=lambda v: (-uses[v], v), default=None)
        form[w], count[w] = (best if best and uses[best] >= 2 * uses[w] else None), len(close)
    out = []
    for w in uses:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, uses[w], count[w], uses.get(form[w])))
    return out


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def lines_once(texts, percent=90):
    """Each text without the lines that are like one of an earlier text or place, groups taken as a whole."""
    plain = lambda line: " ".join(re.findall(r"[a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), line))) or "".join(line.split())
    first = {}
    for i, text in enumerate(texts):
        for k, line in enumerate(text.split("\n")):
            if plain(line):
                first.setdefault(plain(line), (i, k))
    group = {line: line for line in first}
    ordered = sorted(first, key=first.get)
    for i, x in enumerate(ordered):
        for y in ordered[:i]:
            most = max(len(x), len(y)) * (100 - percent) // 100
            if most and abs(len(x) - len(y)) <= most and group[x] != group[y] and _edits(x, y) <= most:
                old, new = group[x], group[y]
                group = {line: new if g == old else g for line, g in group.items()}
    kept = {}
    for line in ordered:
        kept.setdefault(group[line], first[line])
    stays = lambda i, k, line: not plain(line) or kept[group[plain(line)]] == (i, k)
    return ["\n".join(x for k, x in enumerate(t.split("\n")) if stays(i, k, x)) for i, t in enumerate(texts)]
