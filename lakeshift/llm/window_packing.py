"""Fill training windows with documents, leaving next to no padding: best-fit decreasing.

A document's ids, closed by an end id, are first cut into full windows.  What is
left of each document is packed a bounded run at a time, longest first, each piece
into the open window that it fills best; a segment tree over the windows' free
room finds that window in a few steps.

Windows are padded to their full size, except where their length is a power of
two.  So the gaps that best fit leaves are closed by cutting up the emptiest
windows, and the last window of a run is divided at powers of two.  Only these
pieces are cut; all other documents stay whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import store
from .memo import forgetting
from .packing import WordEncoder, slices

#: Size of a run of pieces that is packed together: 4 bytes an id, and what a piece takes besides.
RUN_BYTES = 16_000_000
PIECE_BYTES = 200

_ENCODERS: dict[str, WordEncoder] = {}  # one per worker process


class OpenWindows:
    """Windows by their free room; finds the least room that is enough.

    The leaves of a segment tree count the windows with 0, 1, 2, ... free places,
    inner nodes those below them.
    """

    def __init__(self, size: int) -> None:
        self._leaves = 1 << size.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._windows: dict[int, list[int]] = defaultdict(list)

    def add(self, window: int, room: int) -> None:
        self._windows[room].append(window)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the window, and its room, that ``need`` fills best; None if none has room."""
        node = self._leaves + need
        while not self._count[node]:  # up to the first subtree to the right that has a window
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._change(room, -1)
        return self._windows[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        node = self._leaves + room
        while node:
            self._count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: list[int], size: int) -> list[list[int]]:
    """The pieces' numbers, window by window; no piece is longer than ``size``."""
    windows: list[list[int]] = []
    free = OpenWindows(size)
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = free.take(lengths[piece])
        if found is None:
            found = len(windows), size
            windows.append([])
        window, room = found
        windows[window].append(piece)
        if room > lengths[piece]:
            free.add(window, room - lengths[piece])
    return windows


def close_gaps(windows: list[list[int]], lengths: list[int], size: int) -> list[list[tuple[int, int, int]]]:
    """The same pieces as ``(piece, start, length)``, cut so that no window needs padding.

    The emptiest windows are cut up to fill the gaps of the others.  The last of them is
    divided into windows whose lengths are powers of two.
    """
    filled = sorted(([(piece, 0, lengths[piece]) for piece in window] for window in windows),
                    key=lambda parts: sum(part[2] for part in parts))
    spare: list[tuple[int, int, int]] = []
    first = 0  # windows before this one are cut up

    def cut(room: int) -> Iterator[tuple[int, int, int]]:
        while room:
            piece, start, length = spare.pop()
            if length > room:
                spare.append((piece, start + room, length - room))
                length = room
            yield piece, start, length
            room -= length

    out = []
    last = len(filled)
    while first < last:
        last -= 1
        parts = filled[last]
        room = size - sum(part[2] for part in parts)
        while first < last and sum(part[2] for part in spare) < room:
            spare += filled[first]
            first += 1
        have = sum(part[2] for part in spare)
        if have < room:  # the last window: nothing is left that could fill it
            spare += parts
            break
        out.append([*parts, *cut(room)])
    rest = sum(part[2] for part in spare)
    while rest:
        length = min(size, 1 << rest.bit_length() - 1)
        out.append(list(cut(length)))
        rest -= length
    return out


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, size: int) -> Iterator[pa.RecordBatch]:
    """Each document's pieces; full windows have a number already, below zero."""
    if tokenizer not in _ENCODERS:
        _ENCODERS[tokenizer] = WordEncoder(tokenizer)
    encoder = _ENCODERS[tokenizer]
    full = -(TaskContext.get().partitionId() << 40) - 1
    with forgetting(encoder.memo):
        for batch in batches:
            kind, at = batch.schema.field("doc_id").type, 0
            for run in slices(batch.column("text")):
                rows = []
                for encoded in encoder.encode(run):
                    ids, name = np.append(encoded, np.uint32(end_id)), batch.column("doc_id")[at].as_py()
                    for start in range(0, len(ids), size):
                        part = ids[start:start + size]
                        rows.append((name, start, len(part), part.tobytes(), len(ids),
                                     full if len(part) == size else None))
                        full -= len(part) == size
                    at += 1
                kinds = {"doc_id": kind, "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(),
                         "doc_tokens": pa.int64(), "sequence_id": pa.int64()}
                yield pa.record_batch({k: pa.array(c, t) for (k, t), c in zip(kinds.items(), zip(*rows))})


def _packed(frames: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    # Numbers are unique over tasks, and a task that runs again gives the same ones.
    number = TaskContext.get().partitionId() << 40
    waiting: list[pd.DataFrame] = []

    def packed() -> pd.DataFrame:
        nonlocal number
        run = pd.concat(waiting, ignore_index=True)
        waiting.clear()
        lengths, ids = run["length"].tolist(), run["ids"].tolist()
        rows = []
        for window in close_gaps(best_fit_decreasing(lengths, size), lengths, size):
            offset = 0
            for piece, start, length in window:
                rows.append((piece, start, length, ids[piece][4 * start:4 * (start + length)], number, offset))
                offset += length
            number += 1
        of, start, length, part, sequence, offset = zip(*rows)
        out = run.iloc[list(of)].reset_index(drop=True)
        return out.assign(start=out["start"] + np.array(start), length=length, ids=part,
                          sequence_id=sequence, offset=offset)

    held = 0
    for frame in frames:
        waiting.append(frame)
        held += 4 * int(frame["length"].sum()) + PIECE_BYTES * len(frame)
        if held >= RUN_BYTES:
            yield packed()
            held = 0
    if held:
        yield packed()


def pack_windows(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's token ids as unsigned little-endian 32-bit numbers, ``start``
    its place in the document, ``doc_tokens`` the document's ids with the closing ``end_id``,
    and ``offset`` its place in the window ``sequence_id``.  ``tokenizer`` is the path of a
    tokenizer file that every executor can open, of the kind that drops white space.

    Missing and empty texts have the end id only.  Repeated rows are packed as often as they
    occur, also those without a ``doc_id``.  Other columns are ignored.  An empty table gives
    no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long"
    pieces = store(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _encoded(batches, tokenizer, end_id, size), schema), "windows")
    full, rest = pieces.where("sequence_id is not null"), pieces.where("sequence_id is null")
    held = rest.agg(F.sum(4 * F.col("length") + PIECE_BYTES)).first()[0] or 0
    # Dealt by hash and sorted by another one: every run has the corpus's mix of lengths, however the table is
    # sorted, and a task that runs again finds the same order.
    key = ["doc_id", "start", F.crc32("ids")]
    dealt = rest.repartition(max(1, -(-held // RUN_BYTES)), *key).sortWithinPartitions(F.xxhash64(*key), *key)
    packed = dealt.mapInPandas(lambda frames: _packed(frames, size), schema + ", offset long")
    return full.withColumn("offset", F.lit(0).cast("long")).unionByName(packed)
