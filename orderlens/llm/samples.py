"""Bounded samples of labelled documents, for classifiers that are trained on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FINE = 10**12  # steps of a sampling share, enough for any number of labels


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, use: Column, sizes: dict[int, int], longest: int = 100_000
) -> tuple[list[str], list[int]]:
    """Texts and labels (0 or 1) of about ``sizes[k]`` documents of each class k among the rows that ``use`` admits.

    Documents are chosen by a hash of their id, so the choice is the same on every run and spread over the table.
    Texts above ``longest`` characters are not learned from. Rows without an id, a text or a label are passed over; of
    an id's several labels the largest counts.
    """
    known = labels.filter(use & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    known = known.filter(F.col("label").isin(0, 1))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    wanted = F.lit(False)
    for value, count in counts.items():
        share = int(_FINE * min(1.0, sizes[value] / count))
        wanted |= (F.col("label") == value) & (F.pmod(F.xxhash64("doc_id"), F.lit(_FINE)) < share)
    bound = 2 * sum(sizes.values())
    chosen = known.filter(wanted).limit(bound)
    rows = docs.select("doc_id", "text").filter(F.length("text") <= longest).join(F.broadcast(chosen), "doc_id")
    found = rows.select("text", "label").limit(bound).collect()
    found.sort()  # independent of the order in which tasks end
    return [r["text"] for r in found], [r["label"] for r in found]
