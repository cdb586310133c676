"""Near-duplicate documents: SuperMinHash signatures, banding, full check, union-find.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more; linked documents form groups.

1. Every text becomes a set of 64-bit shingle hashes and a SuperMinHash
   signature of it.  Only the signature's band keys and a 128-bit digest of the
   set leave the task.  Equal sets collapse to one class here, so a text
   copied a million times counts once from now on.
2. Classes that share a band key may be similar.  Each is tied to the smallest
   class of that key, one row per class and key, and the connected components
   of these ties are *families*: similar classes are always in one family.
3. A family's full shingle sets meet in tasks of bounded size: a large family
   is dealt to blocks, and each pair of blocks is one task.  Union-find skips
   what is already in one group, and only the links that joined two groups
   leave the task, at most one per class.
4. Connected components of the links give the groups.

With 32 bands of 5 values, two sets of similarity 0.75 miss each other in every
band with probability 0.0002, and of 0.8 with 0.000003.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import broadcast_narrow, store

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, ROWS = 32, 5
#: Shingles per block of a family; a task holds two blocks.
BLOCK_SHINGLES = 2_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_WEIGHTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                     0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    # The finaliser of the splitmix64 generator: every input bit changes half of the output.
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles, A-Z lower-cased.

    A text of one to four words has one shingle, the whole sequence; a text
    without words has none.
    """
    # bytes.lower and bytes.split know ASCII letters and ASCII white space only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - SHINGLE_WORDS + 1
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        total += hashes[k:k + n] * _WEIGHTS[k]
    return np.unique(_mix(total))


def super_minhash(elements: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """SuperMinHash signature of a set of hashes (Ertl, 2017).

    Every element deals the ranks 0, 1, ... to the signature's slots in a random
    order of its own, and a slot keeps the least rank plus random fraction it
    is dealt.  All elements deal one rank at a time here, so the work stops as
    soon as no slot can improve: after one rank for long texts.
    """
    best = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    steps = np.arange(1, size + 1, dtype=np.uint64) * _STEP
    low, rows, order = np.uint64(0xFFFFFFFF), np.arange(len(elements)), None
    for rank in range(size):
        drawn = _mix(elements + steps[rank])
        pick = rank + ((drawn & low) * np.uint64(size - rank) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            slot = order[rows, pick]
        np.minimum.at(best, slot, np.uint64(rank << 32) | (drawn >> np.uint64(32)))
        if int(best.max()) < (rank + 1) << 32:
            break
        if order is None:  # from now on the elements' shuffles are needed
            order = np.tile(np.arange(size, dtype=np.int16), (len(elements), 1))
        order[rows, pick] = order[rows, rank]
    return best


def _bands(signature: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP
    for column in signature.reshape(BANDS, ROWS).T:
        keys = _mix(keys ^ column) + _STEP
    return keys.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: list[tuple] = []
        for text in batch.column("text"):
            s = shingles(text.as_py())
            digest = [int(_mix(s + c).sum(dtype=np.uint64).view(np.int64)) for c in _WEIGHTS[:2]]
            out.append((len(s), *digest, _bands(super_minhash(s)) if len(s) else None))
        n, a, b, bands = zip(*out) if out else ((), (), (), ())
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_shingles": pa.array(n, pa.int64()),
                               "set_a": pa.array(a, pa.int64()), "set_b": pa.array(b, pa.int64()),
                               "bands": pa.array(bands, pa.list_(pa.int64()))})


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py()).view(np.int64) for text in batch.column("text")]
        yield pa.record_batch({"node": batch.column("doc_id"), "shingles": pa.array(sets, pa.list_(pa.int64()))})


def link_block(nodes: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links between similar sets that connect each group of them, at most one per set.

    An inverted index gives a set's overlap with all others at once.  Sets of
    the largest group need no look-up of their own: whatever links them to the
    outside is found from the other end.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    by_code = owner[np.argsort(codes, kind="stable")]
    ends = np.cumsum(np.bincount(codes))
    starts = ends - np.bincount(codes)
    first = np.cumsum(sizes) - sizes
    group, links = np.arange(len(sets)), []
    members = np.ones(len(sets), np.int64)
    # Sets of middling size first: they tend to be nearest to the rest of their group.
    waiting = np.argsort(np.abs(sizes - np.median(sizes)), kind="stable")
    while len(waiting):
        skipped = []
        for i in waiting:
            if group[i] == members.argmax():
                skipped.append(i)
                continue
            own = codes[first[i]:first[i] + sizes[i]]
            shared = np.bincount(np.concatenate([by_code[a:b] for a, b in zip(starts[own], ends[own])]),
                                 minlength=len(sets))
            near = np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared))
            for other in near[np.unique(group[near], return_index=True)[1]]:
                if group[other] != group[i]:
                    links.append((int(nodes[i]), int(nodes[other])))
                    old, new = group[other], group[i]
                    members[new] += members[old]
                    members[old] = 0
                    group[group == old] = new
        # Another group may have become the largest since these were skipped.
        waiting = [i for i in skipped if group[i] != members.argmax()]
    return links


def _link_family(table: pa.Table) -> pa.Table:
    column = table.column("shingles").combine_chunks()
    sets = [s.values.to_numpy() for s in column]
    links = link_block(table.column("node").to_numpy(), sets)
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (long columns a, b) as ``node, component``.

    A component is named by its smallest node.  Alternates the large-star and
    small-star steps of Kiveris et al. (2014): each hangs a node's neighbours
    onto the smallest of them, which keeps the number of edges and needs a
    number of rounds that grows with the logarithm of the longest chain.  Each
    round is stored, and a round that changes nothing ends the loop.
    """
    def hang(pairs: DataFrame) -> DataFrame:
        # pairs (u, v): hang every neighbour v of u, and u itself, onto the least of them.
        least = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        return pairs.join(least, "u")

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "components")
    before = state(edges)
    while before[0]:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        large = hang(both).where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        small = hang(large.select(F.col("a").alias("u"), F.col("b").alias("v")))
        small = (small.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        edges = store(small, "components")
        after = state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` of the document's group; that
    document is kept.  Documents without text or words are linked with nothing.
    ``doc_id`` is a long: rows that repeat one count as one document, and rows
    without one belong to no group and are kept, unless an equal text with an id
    takes them into its group.  Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    sketches = store(texts.mapInArrow(
        _sketches, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    classes = store(sketches.where("n_shingles > 0").groupBy("set_a", "set_b")
                    .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
                         F.first("bands").alias("bands")).where("node is not null"), "classes")

    banded = classes.select("node", F.explode("bands").alias("key"))
    met = banded.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    ties = banded.join(met, "key").where("node <> least").select(F.col("node").alias("a"), F.col("least").alias("b"))
    families = store(components(ties).withColumnRenamed("component", "family"), "families")

    sized = families.join(classes.select("node", "n_shingles"), "node")
    blocks = sized.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.expr("if(blocks = 1, array(0L), filter(sequence(0L, blocks - 1), i -> i <> own))"))
    dealt = (sized.join(blocks, "family").withColumn("own", own)
             .select("node", "family", "own", other.alias("other"))
             .select("node", "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    ids = broadcast_narrow(families.select(F.col("node").alias("doc_id")), 8)
    sets = texts.join(ids, "doc_id", "left_semi").mapInArrow(_shingle_sets, "node long, shingles array<long>")
    links = (sets.join(dealt, "node").groupBy("family", "i", "j")
             .applyInArrow(lambda key, table: _link_family(table), "a long, b long"))

    groups = components(links)
    named = (classes.select("set_a", "set_b", "node").join(groups, "node", "left")
             .select("set_a", "set_b", F.coalesce("component", "node").alias("component")))
    return (sketches.drop("bands").join(named, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all its columns kept."""
    dropped = near_duplicate_groups(docs).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(broadcast_narrow(dropped, 8), "doc_id", "left_anti").select(docs.columns)
