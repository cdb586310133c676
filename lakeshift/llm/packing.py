"""Fill token sequences with documents: vector best-fit packing.

A document's ids, closed by an end id, are cut only where they exceed a
sequence.  The pieces then go to sequences that have room for them in every
respect: tokens, number of documents, and attention cost (the sum of squared
lengths).  Of the sequences with room, a piece takes the one that it leaves
with the smallest weighted residual.

Tokenizing writes one narrow row per piece; the text goes no further.  These rows
are dealt by hash and packed a bounded run at a time.  So every run has the
corpus's mix of lengths, however the table is sorted, and short pieces anywhere
fill the room that long ones leave.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from .common import store
from .memo import Memo, forgetting

#: Bytes of text that a task encodes at a time, and pieces it packs at a time.
BYTES_AT_ONCE = 2_000_000
PIECES_AT_ONCE = 20_000
#: Plain words that are encoded as one text.
WORDS_AT_ONCE = 200


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each kind of room counts in the choice of a sequence."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 ** 2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


class WordEncoder:
    """Ids of texts for a tokenizer that drops white space and never joins across it.

    Words repeat, so each new word is encoded once and then looked up.  Most such
    tokenizers also ignore the case and part letters from punctuation; then
    ``Word,`` counts as ``word`` and a comma, which leaves fewer words to encode.

    Most new words are letters that the tokenizer neither changes nor parts.  They
    go straight to its merges, many in one text; the tokens that end a word show
    where each one's ids stop.
    """

    def __init__(self, path: str) -> None:
        # A task has one core; the tokenizer's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._merges = Tokenizer(self._tokenizer.model)
        self._merges.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self._last = self._last_tokens()
        self._letters = self._plain_letters()
        self.memo = Memo(self._ids)
        added = [re.escape(token.content.lower()) for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._unfolded = "|".join([*added, r"[\x{300}-\x{36F}]"])
        whole, parted = self._tokenizer.encode_batch(["Az.", "az ."], add_special_tokens=False)
        self._folds = whole.ids == parted.ids

    def _words(self, texts: pa.Array) -> pa.ListArray:
        if self._folds:
            lower = pc.ascii_lower(texts)
            # Strings of special tokens hold as they are written only, and some marks join small letters only.
            unfolded = pc.match_substring_regex(lower, self._unfolded)
            texts = pc.if_else(unfolded, texts, pc.replace_substring_regex(lower, "([a-zß-öø-ÿ])([,.:;!?])", r"\1 \2"))
        return pc.ascii_split_whitespace(texts)

    def _last_tokens(self) -> np.ndarray:
        """For each id, whether its token ends a word; none does if the model doesn't mark them."""
        vocabulary = self._tokenizer.get_vocab()
        last = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if suffix:
            last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        return last

    def _plain_letters(self) -> frozenset[str]:
        """Letters that the merges alone encode as the whole tokenizer does, within a word and by themselves."""
        if not self._last.any():
            return frozenset()
        letters = [c for c in map(chr, range(0x600)) if c.isalpha()]
        both = [t.encode_batch_fast([f"a{c}a {c}" for c in letters], add_special_tokens=False)
                for t in (self._tokenizer, self._merges)]
        return frozenset(c for c, whole, merged in zip(letters, *both) if whole.ids == merged.ids)

    def _single(self, words: list[str]) -> Iterator[bytes]:
        for i in range(0, len(words), 50_000):
            for found in self._tokenizer.encode_batch_fast(words[i:i + 50_000], add_special_tokens=False):
                yield np.array(found.ids, "<u4").tobytes()

    def _joined(self, words: list[str]) -> Iterator[bytes]:
        for i in range(0, len(words), WORDS_AT_ONCE):
            run = words[i:i + WORDS_AT_ONCE]
            found, = self._merges.encode_batch_fast([" ".join(run)], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            ends = (4 * np.flatnonzero(self._last[ids]) + 4).tolist()
            if len(ends) == len(run):
                coded = ids.tobytes()
                yield from (coded[a:b] for a, b in zip([0, *ends], ends))
            else:
                yield from self._single(run)

    def _ids(self, words: list[str]) -> Iterator[bytes]:
        """Each word's ids as unsigned little-endian 32-bit numbers."""
        plain = [bool(word) and self._letters.issuperset(word) for word in words]
        joined = self._joined(list(compress(words, plain)))
        single = self._single([word for word, is_plain in zip(words, plain) if not is_plain])
        return (next(joined if is_plain else single) for is_plain in plain)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each text's ids; a missing text has none."""
        words = self._words(pc.fill_null(texts, ""))
        coded = words.values.dictionary_encode()
        known = self.memo.values(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts = np.cumsum(sizes) - sizes
        codes = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        # The ids of all words one after the other, each fetched from where its word has them.
        at = np.arange(ends[-1], dtype=np.int32)
        at += np.repeat((starts[codes] - ends[:-1]).astype(np.int32), sizes[codes])
        ids = np.frombuffer(b"".join(known), "<u4")[at]
        bounds = ends[words.offsets.to_numpy()]
        return (ids[a:b] for a, b in zip(bounds[:-1], bounds[1:]))


def slices(texts: pa.Array, limit: int = BYTES_AT_ONCE) -> Iterator[pa.Array]:
    """Runs of texts of about ``limit`` bytes, so that memory follows bytes and not rows."""
    run = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:]) if b > a)


_ENCODERS: dict[str, WordEncoder] = {}  # one per worker process; only the words are forgotten between tasks


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, most: int) -> Iterator[pa.RecordBatch]:
    if tokenizer not in _ENCODERS:
        _ENCODERS[tokenizer] = WordEncoder(tokenizer)
    encoder = _ENCODERS[tokenizer]
    with forgetting(encoder.memo):
        for batch in batches:
            rows, at = [], 0
            ids = batch.column("doc_id").to_pylist()
            for run in slices(batch.column("text")):
                for encoded in encoder.encode(run):
                    encoded = np.append(encoded, np.uint32(end_id))
                    for piece, start in enumerate(range(0, len(encoded), most)):
                        part = encoded[start:start + most]
                        rows.append((ids[at], piece, start, len(part), zlib.crc32(part)))
                    at += 1
            if rows:
                columns = zip(*rows)
                kinds = {"doc_id": batch.schema.field("doc_id").type, "piece": pa.int32(), "start": pa.int64(),
                         "length": pa.int64(), "ids_crc32": pa.int64()}
                yield pa.record_batch({k: pa.array(c, t) for (k, t), c in zip(kinds.items(), columns)})


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces first.

    Room and needs are shares of the capacity.  Only sequences that can still
    take the shortest piece stay in the search.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)[:, None]
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]) / full[:, None]
    order = np.argsort(-lengths, kind="stable")
    least = needs[:, order[-1]] if len(order) else None
    room = np.ones((3, 256))  # of the open sequences, each with its number
    number, opened, open_now = np.zeros(256, np.int64), 0, 0
    used: list[int] = []
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    slack = 1e-9
    for i in order:
        need = needs[:, i]
        left = room[:, :open_now] - need[:, None]
        fits = left.min(axis=0, initial=1) >= -slack
        if fits.any():
            at = int(np.where(fits, (weights * left * left).sum(axis=0), np.inf).argmin())
        else:
            if open_now == room.shape[1]:
                room = np.hstack([room, np.ones_like(room)])
                number = np.hstack([number, np.zeros_like(number)])
            at, open_now = open_now, open_now + 1
            room[:, at], number[at] = 1, opened
            used.append(0)
            opened += 1
        room[:, at] -= need
        sequence[i], offset[i] = number[at], used[number[at]]
        used[number[at]] += int(lengths[i])
        if (room[:, at] < least - slack).any():  # nothing fits any more: the last open one takes its place
            open_now -= 1
            room[:, at], number[at] = room[:, open_now], number[open_now]
    return sequence, offset


def _packed(frames: Iterator[pd.DataFrame], capacity: Capacity) -> Iterator[pd.DataFrame]:
    # Numbers are unique over tasks, and a task that runs again gives the same ones.
    first = TaskContext.get().partitionId() << 40
    waiting: list[pd.DataFrame] = []

    def packed() -> pd.DataFrame:
        nonlocal first
        run = pd.concat(waiting, ignore_index=True)
        waiting.clear()
        sequence, offset = best_fit(run["length"].to_numpy(), capacity)
        run["sequence_id"], run["offset"] = sequence + first, offset
        first += int(sequence.max()) + 1
        return run

    for frame in frames:
        for i in range(0, len(frame), PIECES_AT_ONCE):
            waiting.append(frame.iloc[i:i + PIECES_AT_ONCE])
            if sum(map(len, waiting)) >= PIECES_AT_ONCE:
                yield packed()
    if sum(map(len, waiting)):
        yield packed()


def pack_pieces(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """``pieces`` (doc_id, piece, start, length, ids_crc32) with each one's ``sequence_id`` and ``offset``."""
    key = ["doc_id", "piece", "ids_crc32"]
    runs = max(1, -(-pieces.count() // PIECES_AT_ONCE))
    # Sorted by another hash, as rows arrive in the order of the files; a task that runs again finds the same order.
    dealt = pieces.repartition(runs, *key).sortWithinPartitions(F.xxhash64(*key), *key)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInPandas(lambda frames: _packed(frames, capacity), schema + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: Capacity = Capacity(), end_id: int = 1) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``tokenizer`` is the path of a tokenizer file that every executor can open,
    of the kind that drops white space.  Documents without text have the end id
    only.  Repeated rows are packed as often as they occur.  Other columns are
    ignored.
    """
    most = min(capacity.tokens, int(capacity.attention ** 0.5))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    pieces = store(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _pieces(batches, tokenizer, end_id, most), schema), "pieces")
    return pack_pieces(pieces, capacity)
