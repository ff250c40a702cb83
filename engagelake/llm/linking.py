"""Groups of linked items, found through the lists they share, without meeting pair by pair.

An item can be in many inverted lists, and a list can hold a large share of all
items. So the members of a list, in order, are first compared with just its first one
and the one before. Most of a large group of near copies is linked by that. Only then are the items compared
that share a list and are still in different groups, and at least one of such a
pair is outside the group of the list's first item. Together these comparisons
miss no link between groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagelake.llm.components import connected_components
from engagelake.llm.tables import discard, saved


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (gram, set, about) sorted by gram: members of lists with two sets or more, with each list's first and the member before."""
    held: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None  # the last row, not yet sent, of a list still alone
    gram, first, before = None, (0, 0), (0, 0)
    for batch in batches:
        g, s, n = (batch.column(i).to_numpy() for i in range(3))
        if held is not None:
            g, s, n = (np.concatenate([x, y]) for x, y in zip(held, (g, s, n), strict=True))
        if not len(g):
            continue
        new = np.ones(len(g), bool)
        new[1:] = (g[1:] != g[:-1]) | (s[1:] != s[:-1])
        g, s, n = g[new], s[new], n[new]
        head = np.ones(len(g), bool)
        head[1:] = g[1:] != g[:-1]
        running = gram is not None and g[0] == gram
        at = np.maximum.accumulate(np.where(head, np.arange(len(g)), 0))
        hub, hub_n = s[at], n[at]
        prev, prev_n = np.where(head, s, np.roll(s, 1)), np.where(head, n, np.roll(n, 1))
        if running:
            prev[0], prev_n[0] = before
            hub, hub_n = np.where(g == gram, first[0], hub), np.where(g == gram, first[1], hub_n)
        alone = head.copy()
        alone[:-1] &= head[1:]
        held = None
        if running:
            alone[g == gram] = False
        if alone[-1]:
            held, gram = (g[-1:], s[-1:], n[-1:]), None
        else:
            gram, first, before = g[-1], (hub[-1], hub_n[-1]), (s[-1], n[-1])
        keep = ~alone
        columns = {"gram": g, "set": s, "about": n, "hub": hub, "hub_about": hub_n, "previous": prev, "previous_about": prev_n}
        yield pa.RecordBatch.from_pydict({k: pa.array(v[keep]) for k, v in columns.items()})


#: To how many others an item is compared at first.
FIRST_LINKS = 6
LISTS = "gram long, set long, about long, hub long, hub_about long, previous long, previous_about long"


def inverted_lists(rows: DataFrame, order: str = "set") -> DataFrame:
    """Lists with two different items or more, from rows (gram, set, about), all long.

    ``about`` is a number that helps to compare items. ``order`` names the column that
    sorts each list, with one value for each item; good orders put an item first that
    is like most others, or like items next to each other. Each member also carries
    the first item of its list and the one before it. A task reads its lists as a sorted stream, so the
    length of a list doesn't matter to its memory.
    """
    ordered = rows.repartition("gram").sortWithinPartitions("gram", order, "set")
    return saved(ordered.mapInArrow(_merge, LISTS), "shared_lists")


def linked_groups(
    lists: DataFrame,
    close: Callable[[Column, Column], Column],
    enough: Callable[[Column, Column, Column], Column],
    verify: Callable[[DataFrame], DataFrame],
    details: DataFrame | None = None,
    possible: Callable[[str, str], Column] | None = None,
    first_links: int = FIRST_LINKS,
    first_met: int = 1,
) -> DataFrame:
    """Connected groups of items, as ``node`` and ``component``; items without links are absent.

    ``close(a, b)`` rules a pair out by what is known about both; ``enough(met, a, b)``
    does so by the number of lists they share. Both must be symmetric in a and b.
    ``verify`` keeps the true links of a table of pairs (a, b). ``details`` may hold
    more columns about each ``set``; ``possible(x, y)`` rules out pairs by the details
    and ``about`` of the rows aliased x and y. At first, each item is compared to
    ``first_links`` others at the most, each in ``first_met`` lists or more.

    ``lists`` is used up: each large table is removed once the next one is written.
    """

    def likely(pairs: DataFrame, most: int | None = None) -> DataFrame:
        counted = pairs.groupBy("a", "b").agg(F.count("*").alias("met"), F.first("n").alias("n"), F.first("m").alias("m"))
        # First comparisons know only some of the lists that a pair shares.
        counted = counted.where(enough(F.col("met") * (4 if most else 1), F.col("n"), F.col("m")))
        if most:  # the first comparisons only save later ones
            counted = counted.where(F.col("met") >= first_met)
            best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("met")).alias("met"), "b"))), 1, most)
            counted = counted.groupBy("a").agg(best.alias("best")).select("a", F.explode("best.b").alias("b"))
        return saved(counted.select("a", "b"), "likely_links")

    few = lists.selectExpr("set a", "hub b", "about n", "hub_about m").union(lists.where("previous <> hub").selectExpr("set a", "previous b", "about n", "previous_about m"))
    links = saved(verify(likely(few.where((F.col("a") != F.col("b")) & close(F.col("n"), F.col("m"))), first_links)), "first_links")
    groups = saved(connected_components(links), "first_groups")

    member = lists.join(groups.selectExpr("node set", "component"), "set", "left").join(groups.selectExpr("node hub", "component hub_group"), "hub", "left")
    member = member.select("gram", "set", "about", F.coalesce("component", "set").alias("group"), F.coalesce("hub_group", "hub").alias("hub_group"))
    member = saved(member.withColumn("outside", F.col("group") != F.col("hub_group")).drop("hub_group"), "list_members")
    discard(lists)
    if details is not None:  # only lists that still join different groups need them
        still = member.join(member.where("outside").select("gram").distinct(), "gram", "left_semi")
        closed, member = member, saved(still.join(details, "set"), "open_lists")
        discard(closed)
    x, y = member.where("outside").alias("x"), member.alias("y")
    apart = (F.col("x.gram") == F.col("y.gram")) & F.expr("x.group <> y.group and (not y.outside or x.set < y.set)")
    pair = {"a": (F.least, "set"), "b": (F.greatest, "set"), "n": (F.least, "about"), "m": (F.greatest, "about")}
    apart = apart & close(F.col("x.about"), F.col("y.about"))
    met = x.join(y, apart & possible("x", "y") if possible else apart)
    pairs = likely(met.select(*[f(f"x.{c}", f"y.{c}").alias(name) for name, (f, c) in pair.items()]))
    discard(member)
    return connected_components(groups.selectExpr("node a", "component b").union(verify(pairs)))
