"""Personal data in texts: fixed forms, then identifiers found by the labels before them.

The fixed forms (email, IP address, payment card, phone) are seeds. The labels that
precede them, such as ``phone:`` or ``card no =``, and words such as ``my number is``
become patterns. A pattern is trusted by the share of its values that are known to
be personal. What follows a trusted pattern is then personal data too, whatever its
form, and makes further patterns known, until no new one is found.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagelake.llm.tables import broadcast_if_small, saved

#: The possessive forms and look-behinds find the same matches as plain ones, in linear time.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
LABEL = r"(?<![\p{L}\p{N}_])[\p{L}_][\p{L}\p{N}_]{1,30}+\x20?+[:=#]\x20?+\"?+"
#: Words before a value; in running text only values with a digit or an @ count.
WORDS = r"(?<![\p{L}\p{N}_])(?:\p{L}++\x20){2,3}"
MARKED = r"(?=[\p{L}+._%()/-]*+[0-9@])"
VALUE = rf"(?:{FORMS['phone']}|[\p{{L}}\p{{N}}@+._%()/-]{{3,}}[\p{{L}}\p{{N}}])"
TRUST = 0.8
SUPPORT = 5


def _found(pattern: str, kind: Column) -> Column:
    """Matches of a pattern in ``text`` as an array of (start, end, kind, value), in code points."""
    matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    between = F.split("text", pattern, -1)
    step = lambda acc, x: F.struct(
        (acc["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("at"),
        F.concat(
            acc["out"],
            F.array(
                F.struct(
                    (acc["at"] + F.length(x["gap"])).alias("start"),
                    (acc["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"),
                    kind.alias("kind"),
                    x["match"].alias("value"),
                )
            ),
        ).alias("out"),
    )
    pairs = F.filter(F.arrays_zip(between.alias("gap"), matches.alias("match")), lambda x: x["match"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), F.expr("array()").cast(SPANS).alias("out"))
    return F.aggregate(pairs, start, step, lambda acc: acc["out"])


SPANS = "array<struct<start:int,end:int,kind:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the check digit of a card number is right."""
    digits = F.filter(F.split(F.reverse(_digits(value)), ""), lambda d: d != "")
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(worth, F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str) -> Callable[[Column], Column]:
    return lambda span: _passes(kind, span["value"])


def _passes(kind: str, value: Column) -> Column:
    length = F.length(_digits(value))
    if kind == "ip":
        return F.rlike(value, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
    if kind == "card":
        return F.when(length.between(12, 19), _luhn(value)).otherwise(False)
    return length.between(9, 15) if kind == "phone" else F.lit(True)


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in FORMS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def trusted_labels(labelled: DataFrame, trust: float = TRUST, support: int = SUPPORT) -> DataFrame:
    """Labels that nearly always precede personal data, with the ``kind`` they announce.

    ``labelled`` has a label, a value and the seed's ``kind`` or null, one row for each
    place. Of a label's different values, ``support`` and a share of ``trust`` must be
    known: seeds, or values of other trusted labels. Trusted labels stay trusted, so this ends.
    """
    edges = saved(labelled.groupBy("label", "value").agg(F.max("kind").alias("kind")), "label_values")
    known, before = edges.where("kind is not null").groupBy("value").agg(F.max("kind").alias("known")), 0
    while True:
        judged = edges.join(known, "value", "left").groupBy("label").agg(F.count("*").alias("n"), F.count("known").alias("sure"), F.mode("known").alias("announced"))
        labels = saved(judged.where(f"sure >= {support} and sure >= {trust} * n").select("label", "announced"), "trusted_labels")
        found = labels.count()
        if found == before:
            return labels.withColumnRenamed("announced", "kind")
        before = found
        values = edges.join(broadcast_if_small(labels), "label", "left").groupBy("value").agg(F.coalesce(F.max("kind"), F.max("announced")).alias("known"))
        known = saved(values.where("known is not null"), "known_values")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text: counts by form, a digest of those spans, and all ``spans``.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 and spans. Null and
    empty texts have none. Repeated rows and null ids keep their own rows.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digit = F.rlike("text", F.lit("[0-9]"))
    none = F.expr("array()").cast(SPANS)
    for i, (kind, pattern) in enumerate(FORMS.items()):
        may = F.contains("text", F.lit(NEEDS[kind])) & (F.lit(True) if kind == "email" else digit)
        text = text.withColumn(kind, F.when(may, F.filter(_found(pattern, F.lit(i)), _valid(kind))).otherwise(none))
    labelled = F.when(F.rlike("text", F.lit("[:=#]")), _found(LABEL + VALUE, F.lit(-1))).otherwise(none)
    worded = F.when(F.rlike("text", F.lit("[0-9@]")), _found(WORDS + MARKED + VALUE, F.lit(-1))).otherwise(none)
    table = text.withColumn("base", F.concat(*FORMS)).withColumn("labelled", F.concat(labelled, worded))
    table = saved(table.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in FORMS], "base", "labelled", F.monotonically_increasing_id().alias("row")), "personal_data")

    places = table.where(F.size("labelled") > 0).select("row", "base", F.explode("labelled").alias("place"))
    label = F.regexp_extract("place.value", f"^({LABEL}|{WORDS})", 1)
    value = F.substring("place.value", F.length("label") + 1, F.length("place.value"))
    places = places.withColumn("label", label).withColumn("start", F.col("place.start") + F.length("label")).withColumn("end", F.col("place.end"))
    touching = F.filter("base", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    seed = F.get(touching, F.lit(0))
    name = F.regexp_replace(F.lower("label"), r"[\s\"]", "")
    places = saved(places.select("row", name.alias("label"), F.coalesce(seed["value"], value).alias("value"), "start", "end", seed["kind"].alias("kind")), "labelled_values")
    unseen = places.where("kind is null").drop("kind").join(trusted_labels(places), "label")
    more = unseen.groupBy("row").agg(F.collect_list(F.struct("start", "end", "kind", "value")).alias("more"))
    full = table.join(broadcast_if_small(saved(more, "unseen_identifiers")), "row", "left")
    order = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))
    base, every = _written(order(F.col("base"))), _written(order(F.concat("base", F.coalesce("more", none))))
    return full.select("doc_id", *[f"n_{k}" for k in FORMS], F.sha2(base.cast("binary"), 256).alias("base_sha256"), every.alias("spans"))
