"""Which tokens of two tokenizers stand for the same text.

The first tokenizer is byte-level, the second works on pieces whose spaces are marked.
Every text is tokenized whole by both.  Places where a token of each ends and the next
one of each begins with a space are anchors: they divide the text into windows of
token ids.  Windows repeat all the time, so a task aligns each pair of id sequences
once and looks it up from then on.
"""

from __future__ import annotations

import gc
import re
from array import array
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import store
from .memo import Memo, forgetting

#: Characters that a task aligns at a time; longer texts are divided before a space.
CHARS_AT_ONCE = 1_000_000
#: Parts of texts that are tokenized as one text.
PARTS_AT_ONCE = 200
#: Pairs of token ids are broadcast up to this number; a row of Spark's table of long keys takes about 100 bytes.
PAIRS_BROADCAST = 1_500_000

SPACE = "▁"
_AFTER_WORD = re.compile(r"(?<=\S)(?= )")
_DOUBLE_WHITE = re.compile(r"^ |\s ")

LINKS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())]))


def divide(text: str) -> list[str]:
    """Parts of space + ``text`` that both tokenizers treat on their own.

    No token of either has a space after another character, so a space that follows one
    always begins a token.
    """
    if _DOUBLE_WHITE.search(text):
        return _AFTER_WORD.split(" " + text)
    return [" " + word for word in text.split(" ")]


def byte_level_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves, the others for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(0x100 + i): byte for i, byte in enumerate(other)}


@contextmanager
def without_cycle_search():
    """Pause Python's search for reference cycles: millions of small tuples make it slow, and none is in a cycle."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


def _spans(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``count`` of them."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + count, count)


def _slices(data: bytes, count: np.ndarray, width: int) -> list[bytes]:
    """``data`` in consecutive slices of ``count`` numbers, each ``width`` bytes long."""
    ends = [0, *(np.cumsum(count) * width).tolist()]
    return [data[i:k] for i, k in zip(ends, ends[1:])]


def _pieces(count_a: np.ndarray, count_b: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[bytes]:
    """The ids of consecutive pieces of text, of which each has so many of ``a`` and ``b``."""
    total = 1 + count_a + count_b
    starts = np.cumsum(total) - total
    ids = np.empty(total.sum(), "<i4")
    ids[starts] = count_a
    ids[_spans(starts + 1, count_a)] = a
    ids[_spans(starts + 1 + count_a, count_b)] = b
    return _slices(ids.tobytes(), total, 4)


class TextAligner:
    """Token ids of texts by both tokenizers, and the links between them.

    The ids of a piece of text are kept as 32-bit numbers: how many the first tokenizer has, these,
    and those of the second.  A link is a 64-bit number: the first id, 32 bits of which the upper 30
    are the second id, and two bits that say whether the token of either (1: first, 2: second) ends there.
    """

    def __init__(self, byte_level: str, pieces: str) -> None:
        self._a = Tokenizer.from_file(byte_level)
        self._a.encode_special_tokens = True  # their strings in a text are plain text
        self._b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        byte = byte_level_bytes()
        vocabulary = sorted((i, token) for token, i in self._a.get_vocab(with_added_tokens=True).items())
        self._a_bytes = [b""] * (vocabulary[-1][0] + 1)
        for i, token in vocabulary:
            self._a_bytes[i] = bytes(map(byte.get, token)) if all(c in byte for c in token) else token.encode()
        self._b_bytes = [self._piece_bytes(i) for i in range(self._b.get_piece_size())]
        self._sizes = [np.array([len(token) for token in tokens]) for tokens in (self._a_bytes, self._b_bytes)]
        self._spaced = [np.array([token.startswith(b" ") for token in tokens])
                        for tokens in (self._a_bytes, self._b_bytes)]
        # Each id as text, with what follows it within a group and at the end of the group's side.
        self._names = pa.array([f"{i}{mark}" for tokens, marks in ((self._a_bytes, ",|"), (self._b_bytes, ",;"))
                                for i in range(len(tokens)) for mark in marks])
        self._lone_space = self._b.piece_to_id(SPACE)
        self.parts = Memo(self._encoded)
        self.windows = Memo(self._aligned)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        if self._b.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        return b"" if self._b.is_control(i) or self._b.is_unknown(i) else piece.replace(SPACE, " ").encode()

    def _encoded(self, parts: list[str]) -> Iterator[bytes]:
        """The ids of each part, none if the tokens don't give the part back.

        Many parts are tokenized as one text, which is faster.  Where no token reaches over the end of a
        part, the tokens are those of the part alone; else it is tokenized alone.
        """
        runs = [parts[i:i + PARTS_AT_ONCE] for i in range(0, len(parts), PARTS_AT_ONCE)]
        for i in range(0, len(runs), 500):
            for run, a, b in zip(runs[i:i + 500], *self._tokens(["".join(run) for run in runs[i:i + 500]])):
                ends = np.cumsum([len(part.encode()) for part in run])
                a, b = np.array(a, np.int64), np.array(b, np.int64)
                end_a, end_b = np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b])
                if len(a) and np.isin(ends, end_a).all() and np.isin(ends, end_b).all():
                    yield from _pieces(*(np.diff(np.searchsorted(x, ends, "right"), prepend=0) for x in (end_a, end_b)), a, b)
                else:
                    for a, b in zip(*self._tokens(run)):
                        yield array("I", (len(a), *a, *b)).tobytes()

    def _tokens(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of each text by either tokenizer; none where those of one don't give the text back."""
        first = [tokens.ids for tokens in self._a.encode_batch_fast(texts, add_special_tokens=False)]
        # The second one puts a space in front itself, but not if nothing follows.
        second = self._b.encode([text[1:] for text in texts], num_threads=1)
        for i, text in enumerate(texts):
            if text == " ":
                second[i] = [self._lone_space]
            if not (b"".join(map(self._a_bytes.__getitem__, first[i])) == text.encode()
                    == b"".join(map(self._b_bytes.__getitem__, second[i]))):
                first[i] = second[i] = []
        return first, second

    def _split(self, pieces: list[bytes]) -> tuple[np.ndarray, ...]:
        """Of pieces, given as their ids: the number of tokens by either tokenizer, the tokens and where they end."""
        ids = np.frombuffer(b"".join(pieces), "<i4")
        total = np.array([len(piece) for piece in pieces], np.int64) // 4
        starts = np.cumsum(total) - total
        n_a = ids[starts].astype(np.int64)
        n_b = total - 1 - n_a
        a, b = ids[_spans(starts + 1, n_a)], ids[_spans(starts + 1 + n_a, n_b)]
        return n_a, n_b, a, b, np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b])

    def _windows(self, parts: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
        """The parts' windows of ids, divided where tokens of both begin with a space; how many each part has."""
        n_a, n_b, a, b, end_a, end_b = self._split(parts)
        begin_a, begin_b = end_a - self._sizes[0][a], end_b - self._sizes[1][b]
        spaced = np.zeros(end_a[-1] + 1 if len(a) else 1, np.int8)
        spaced[begin_a[self._spaced[0][a]]] = 1
        spaced[begin_b[self._spaced[1][b]]] += 2
        window = np.cumsum(spaced == 3)
        in_a, in_b = window[begin_a] - 1, window[begin_b] - 1
        count_a, count_b = np.bincount(in_a, minlength=window[-1]), np.bincount(in_b, minlength=window[-1])
        last = np.append(0, in_a + 1)[np.cumsum(n_a)]
        return np.diff(last, prepend=0), _pieces(count_a, count_b, a, b)

    def _aligned(self, windows: list[bytes]) -> list[bytes]:
        """Each window's links: a pair of tokens for each stretch of text in which none ends."""
        n_a, _, a, b, end_a, end_b = self._split(windows)
        ends = np.zeros(end_a[-1] + 1, np.int8)
        ends[end_a] = 1
        ends[end_b] += 2
        at = np.flatnonzero(ends)
        ends = ends[at].astype(np.int64)
        ends_a, ends_b = ends & 1, ends >> 1
        links = a[np.cumsum(ends_a) - ends_a].astype("<i8") << 32 | b[np.cumsum(ends_b) - ends_b].astype("<i8") << 2 | ends
        last = np.searchsorted(at, end_a[np.cumsum(n_a) - 1], "right")
        return _slices(links.tobytes(), np.diff(last, prepend=0), 8)

    def _groups(self, links: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Links as text, a row for all up to each of ``ends``: ``a1,a2|b1;a3|b2,b3;``."""
        ends_a, ends_b, ends_both = links & 1 > 0, links & 2 > 0, links & 3 == 3
        sum_a, sum_b = np.cumsum(ends_a), np.cumsum(ends_b)
        group = np.cumsum(ends_both) - ends_both
        through_a, through_b = sum_a[ends_both], sum_b[ends_both]
        group_a, group_b = group[ends_a], group[ends_b]
        number_a, number_b = np.arange(len(group_a)), np.arange(len(group_b))
        # A group's first ids come after all ids of the groups before it, its second ids after its first.
        names = np.empty(len(group_a) + len(group_b), np.int32)
        names[number_a + np.append(0, through_b)[group_a]] = (links[ends_a] >> 32) * 2 + (number_a + 1 == through_a[group_a])
        names[number_b + through_a[group_b]] = (2 * len(self._a_bytes) + ((links[ends_b] & 0xFFFFFFFF) >> 2) * 2
                                                + (number_b + 1 == through_b[group_b]))
        return _joined(self._names, names, np.append(0, sum_a + sum_b)[ends])

    @without_cycle_search()
    def align(self, texts: list[str]) -> dict[str, np.ndarray | pa.Array]:
        """Columns ``n_a, n_b, n_groups, n_links, groups, links``, a row per text."""
        parts = [divide(text) if text else [] for text in texts]
        codes: dict[str, int] = {}
        coded = np.array([codes.setdefault(part, len(codes)) for text in parts for part in text], np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(text) for text in parts])
        known = self.parts.values(list(codes))
        failed = np.isin(owner, owner[np.array([len(ids) == 4 for ids in known], bool)[coded]])
        coded, owner = coded[~failed], owner[~failed]

        # Each part that occurs is aligned once, whatever the number of texts that have it.
        n_windows, windows = self._windows(known)
        found = dict.fromkeys(windows)
        found = dict(zip(found, self.windows.values(list(found))))
        aligned = list(map(found.__getitem__, windows))
        links = np.frombuffer(b"".join(aligned), "<i8")
        ends = np.append(0, np.cumsum([len(x) // 8 for x in aligned], dtype=np.int64))[np.cumsum(n_windows)]

        rows = len(texts)
        sums = {"n_a": links & 1, "n_b": links >> 1 & 1, "n_groups": links & 3 == 3, "n_links": np.ones_like(links)}
        sums = {name: np.diff(np.append(0, np.cumsum(x))[ends], prepend=0) for name, x in sums.items()}
        offsets, pairs, times = _pairs(owner, coded, links >> 32 << 32 | links >> 2 & 0x3FFFFFFF, sums["n_links"], rows)
        groups = _joined(self._groups(links, ends), coded, np.searchsorted(owner, np.arange(rows), "right"))
        return {name: np.bincount(owner, n[coded], rows).astype(np.int64) for name, n in sums.items()} | {
            "groups": pc.utf8_rtrim(groups, ";"), "links": link_lists(offsets, pairs, times)}


def _joined(texts: pa.Array, chosen: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The ``chosen`` of ``texts`` one after the other, a row for all up to each of ``ends``."""
    taken = texts.take(pa.array(chosen))
    _, offsets, data = taken.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(taken) + 1) if len(taken) else np.zeros(1, np.int32)
    return pa.StringArray.from_buffers(len(ends), pa.py_buffer(np.append(np.int32(0), offsets[ends])), data)


def _pairs(owner: np.ndarray, part: np.ndarray, links: np.ndarray, n_links: np.ndarray,
           rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different id pairs and how often it has them; with the offsets of the texts.

    ``owner`` and ``part`` say which parts each text has, ``links`` holds the pairs of all parts.
    """
    pairs, code = np.unique(links, return_inverse=True)
    first = np.cumsum(n_links) - n_links
    seen, times = np.unique(owner << 32 | part, return_counts=True)
    count = n_links[seen & 0xFFFFFFFF]
    key = np.repeat(seen >> 32 << 32, count) | code[_spans(first[seen & 0xFFFFFFFF], count)]
    order = np.argsort(key, kind="stable")
    key, times = key[order], np.repeat(times, count)[order]
    new = np.flatnonzero(np.diff(key, prepend=-1))
    total = np.add.reduceat(times, new) if len(new) else times
    key = key[new]
    return np.searchsorted(key >> 32, np.arange(rows + 1)), pairs[key & 0xFFFFFFFF] if len(key) else key, total


def link_lists(offsets: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> pa.Array:
    """Lists of ``(a, b, n)``."""
    fields = [pa.array(x.astype(np.int32)) for x in (pairs >> 32, pairs & 0xFFFFFFFF, times)]
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays(
        fields, fields=list(LINKS.value_type)))


def _long_text(aligner: TextAligner, text: str) -> dict[str, list | np.ndarray | pa.Array]:
    """As :meth:`TextAligner.align` for one very long text, some of its parts at a time."""
    parts, run, size, results = divide(text), [], 0, []
    for i, part in enumerate(parts):
        run.append(part)
        size += len(part)
        if size >= CHARS_AT_ONCE or i == len(parts) - 1:
            results.append(aligner.align(["".join(run)[1:]]))
            run, size = [], 0
    if not all(result["n_a"][0] for result in results):
        return aligner.align([""])
    links = pa.concat_arrays([result["links"].flatten() for result in results])
    a, b, n = (links.field(name).to_numpy().astype(np.int64) for name in ("a", "b", "n"))
    pairs, code = np.unique(a << 32 | b, return_inverse=True)
    return {name: sum(result[name] for result in results) for name in ("n_a", "n_b", "n_groups", "n_links")} | {
        "groups": [";".join(result["groups"][0].as_py() for result in results)],
        "links": link_lists(np.array([0, len(pairs)]), pairs, np.bincount(code, n).astype(np.int64))}


_ALIGNERS: dict[tuple[str, str], TextAligner] = {}  # one per worker process


def _rows(batches: Iterator[pa.RecordBatch], byte_level: str, pieces: str) -> Iterator[pa.RecordBatch]:
    if (byte_level, pieces) not in _ALIGNERS:
        _ALIGNERS[byte_level, pieces] = TextAligner(byte_level, pieces)
    aligner, number = _ALIGNERS[byte_level, pieces], TaskContext.get().partitionId() << 40

    def row_batch(ids: pa.Array, columns: dict) -> pa.RecordBatch:
        nonlocal number
        number += len(ids)
        return pa.record_batch({"row": np.arange(number - len(ids), number), "doc_id": ids, **columns})

    with forgetting(aligner.parts, aligner.windows):
        for batch in batches:
            ids, run, size, first = batch.column("doc_id"), [], 0, 0
            for i, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                if run and size + len(text) > CHARS_AT_ONCE:
                    yield row_batch(ids.slice(first, len(run)), aligner.align(run))
                    run, size, first = [], 0, i
                if len(text) > CHARS_AT_ONCE:
                    yield row_batch(ids.slice(i, 1), _long_text(aligner, text))
                    first = i + 1
                else:
                    run.append(text)
                    size += len(text)
            if run:
                yield row_batch(ids.slice(first, len(run)), aligner.align(run))


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The tokens of each document by two tokenizers, and how they correspond.

    ``byte_level`` and ``pieces`` are paths of a byte-level tokenizer file and of a sentence-piece
    model that every executor can open.  One row per document: ``row`` (unique), ``doc_id`` and

    * ``n_a, n_b``: tokens by the first and by the second;
    * ``groups``: the shortest runs of ids that end together, as ``a1,a2|b1;a3|b2,b3``, ``n_groups`` in all;
    * ``links``: the different pairs ``(a, b)`` of ids whose tokens overlap, each ``n`` times, ``n_links`` in all.

    Strings of special tokens are plain text.  Missing and empty texts, and those that the tokens of
    either don't give back exactly, have no tokens: zeros, an empty text and no links.  Repeated rows
    stay.  Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _rows(batches, byte_level, pieces),
        f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
        "links array<struct<a: int, b: int, n: int>>")


def count_links(aligned: DataFrame) -> DataFrame:
    """The rows of :func:`align_tokens` (stored, with or without ``groups``) with ``n_best`` and ``count_sum``.

    An id pair counts once for every document that has it linked.  ``count_sum`` adds these numbers
    over a document's links; ``n_best`` is how many of its links have the highest number among all
    pairs with the same first id.
    """
    pair = (F.shiftleft(F.col("link.a").cast("long"), 32) + F.col("link.b")).alias("pair")
    links = aligned.select("row", F.explode("links").alias("link")).select("row", pair, "link.n")
    counts = store(links.groupBy("pair").agg(F.count(F.lit(1)).alias("documents")), "pairs")
    # At most as many rows in a window as the second tokenizer has ids.
    highest = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.select("pair", "documents", (F.col("documents") == highest).alias("best"))
    if counts.count() <= PAIRS_BROADCAST:
        counts = F.broadcast(counts)
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("documents")).alias("count_sum"))
    return aligned.drop("links").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
