"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironlog.llm.inputs import written

LINKS = "a long, b long"


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The links of one task, each node tied to the smallest node that it reaches there."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        top = x
        while root.setdefault(top, top) != top:
            top = root[top]
        while root[x] != top:
            root[x], x = top, root[x]
        return top

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = find(a), find(b)
            if a != b:
                root[max(a, b)] = min(a, b)
    ties = [(x, find(x)) for x in list(root)]
    yield pd.DataFrame([t for t in ties if t[0] != t[1]], columns=["a", "b"], dtype="int64")


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Tie neighbours to the smallest node around: those above a node, or those below it.

    The smallest neighbour is a combinable aggregate, and the join may split a node with
    very many neighbours."""
    if large:
        around = links.union(links.select("b", "a"))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    met = around.join(least, "a")
    if large:
        ties = met.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        ties = met.select("b", "low").union(least.select("a", "low")).toDF("a", "b")
    return ties.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every linked node that
    is not itself the smallest of its component.

    ``links`` has two long columns.  Each task first reduces its links to a forest; then
    large and small stars alternate, each pair of steps written to shared storage, until
    nothing changes.  The number of rounds grows with the logarithm of the longest chain.
    """
    now = written(links.toDF("a", "b").mapInPandas(_forest, LINKS), "links")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.toDF("node", "component")
        seen = state
        now = written(_star(_star(now, large=True), large=False), "links")
