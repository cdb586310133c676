"""Mix sources to target weights by repeating or leaving out documents.

A source's target over its size is the number of copies that each of its
documents should have, rarely a whole number.  Pivotal rounding settles the
fractions: two documents exchange words at random until one of them is whole,
so the source's total never changes and every document keeps its expected
share.  Each task leaves one unsettled document; these meet in tasks of up to
``FAN_IN`` until one is left per source, the only one that is simply drawn.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WORD, store

#: Documents that a task settles at once, and tasks whose leftovers the next one joins.
GROUP_ROWS, FAN_IN = 50_000, 64
#: No document is taken more often than this.
MOST_COPIES = 3
WEIGHTS = (5, 2, 1)


def targets(sizes: list[int], weights: list[float], most: float = MOST_COPIES) -> list[float]:
    """Words to take from each source: shares of all words by weight, at most ``most`` times its size.

    What a source can't give is shared by weight among those that still can.
    """
    left, given, open_ = float(sum(sizes)), [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            given[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(given[i] for i in full)
        open_ -= full
    return given


def settle(share: np.ndarray, words: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Pivotal rounding: all shares but one become 0 or 1, and ``sum(share * words)`` stays.

    Each document in turn is paired with all that follow it.  It gives them words
    or takes some, at odds that keep everyone's expected share, until it is whole
    or they are.  With the largest documents first, the one left over is small.
    """
    share, draws = share.copy(), random.random(len(share))
    total, taken = float(words.sum()), float((share * words).sum())
    scale, shift = 1.0, 0.0  # what the exchanges so far did to the shares of those that follow
    for i, (own, w) in enumerate(zip(share, words)):
        own = own * scale + shift
        total, taken = total - w, taken - own * w
        if i == len(share) - 1 or total <= 0:
            share[i] = own
            break
        gain, loss = min((1 - own) * w, taken), min(own * w, total - taken)
        if gain + loss > 0:
            move = gain if draws[i] * (gain + loss) < loss else -loss
            own += move / w
            # The rest moves evenly towards 0 or towards 1.
            part = move / taken if move > 0 else move / (total - taken) if total > taken else 0.0
            scale, shift = scale * (1 - abs(part)), shift * (1 - abs(part)) + max(0.0, -part)
            taken -= move
        share[i] = own
    whole = np.round(share)
    return np.where(np.abs(share - whole) < 1e-7, whole, share)


def _settler(last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def settled(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["words", "text_hash", "doc_id"], ascending=False, kind="stable")
        random = np.random.default_rng([int(group["place"].iloc[0]), int(group["branch"].iloc[0]), int(last)])
        share = settle(group["share"].to_numpy(), group["words"].to_numpy(float), random)
        if last:
            share = (share > random.random()).astype(float)
        return group.assign(share=share)
    return settled


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """One row per document: ``doc_id, text_hash, size, source_size, target, copies, taken``.

    ``size`` counts words.  ``weights`` go to the sources by code point order,
    missing source last, and repeat.  A document without words is taken 0 times.
    Rows that repeat both id and text share their number of copies.  Runs over
    the same rows agree.
    """
    sized = store(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                              F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                  "sizes")
    # One row per source: as many as there are weights to set.
    sources = sorted(sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect(),
                     key=lambda r: (r[0] is None, r[0] or ""))
    aims = targets([r[1] for r in sources], [weights[i % len(weights)] for i in range(len(sources))])
    groups = [-(-r[2] // GROUP_ROWS) for r in sources]
    plan = docs.sparkSession.createDataFrame(
        [(r[0], i, r[1], aim, aim / r[1] if r[1] else 0.0, n)
         for i, (r, aim, n) in enumerate(zip(sources, aims, groups))],
        "source string, place int, source_size long, target double, rate double, branches long")

    kind = docs.schema["doc_id"].dataType.simpleString()
    units = sized.where("size > 0").groupBy("source", "doc_id", "text_hash").agg(F.sum("size").alias("words"))
    units = (units.join(F.broadcast(plan.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
             .select("place", F.pmod(F.xxhash64("doc_id", "text_hash"), "branches").alias("branch"), "doc_id",
                     "text_hash", "words", (F.col("rate") - F.floor("rate")).alias("share")))
    schema = f"place int, branch long, doc_id {kind}, text_hash long, words long, share double"
    level = store(units.groupBy("place", "branch").applyInPandas(_settler(False), schema), "settled")
    whole, width = level.where("share in (0, 1)"), max(groups, default=1)
    while True:
        width = -(-width // FAN_IN)
        open_ = level.where("share not in (0, 1)").withColumn("branch", F.floor(F.col("branch") / FAN_IN))
        level = open_.groupBy("place", "branch").applyInPandas(_settler(width == 1), schema)
        if width == 1:
            break
        level = store(level, "settled")
        whole = whole.union(level.where("share in (0, 1)"))
    settled = whole.union(level).select("place", "doc_id", "text_hash", "share")

    rows = sized.join(F.broadcast(plan.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
    same = ((rows["place"] == settled["place"]) & rows["doc_id"].eqNullSafe(settled["doc_id"])
            & (rows["text_hash"] == settled["text_hash"]))
    copies = F.when(F.col("size") == 0, 0).otherwise(F.floor("rate") + F.coalesce("share", F.lit(0.0))).cast("int")
    return (rows.join(settled, same, "left")
            .select(rows["doc_id"], "source", rows["text_hash"], "size", "source_size", "target", copies.alias("copies"))
            .withColumn("taken", F.col("size") * F.col("copies")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``docs`` with each row as often as the plan takes it, all columns kept."""
    plan = (mixing_plan(docs, weights).where("copies > 0")
            .groupBy(F.col("doc_id").alias("id"), F.col("source").alias("of"), "text_hash")
            .agg(F.first("copies").alias("copies")))
    same = (docs["doc_id"].eqNullSafe(plan["id"]) & docs["source"].eqNullSafe(plan["of"])
            & (F.xxhash64(docs["text"]) == plan["text_hash"]))
    return (docs.join(plan, same)
            .select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), plan["copies"])).alias("_copy")).drop("_copy"))
