"""Tokens per document, for a byte-level tokenizer.

Only the lengths leave Python.  A text is divided before spaces, where such a
tokenizer always begins a new token, so very long texts take no more memory
than short ones and each distinct piece is encoded once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .memo import Memo, forgetting

#: Characters that a task divides at a time.
CHARS_AT_ONCE = 2_000_000

# A space starts a new token unless it lies inside white space: in "a   b" the
# first two spaces are one token.  Texts with such places are divided only
# where a space precedes something else.
_INSIDE_WHITE = re.compile(r"\s (?:\s|$)")
_BEFORE_WORD = re.compile(r"(?= \S)")


def divide(text: str) -> list[str]:
    """Pieces of ``text`` whose tokens, one after the other, are those of the text."""
    if _INSIDE_WHITE.search(text):
        return _BEFORE_WORD.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


def by_size(texts: Iterable[str], limit: int = CHARS_AT_ONCE) -> Iterator[list[str]]:
    """Runs of texts of about ``limit`` characters, so that memory follows bytes and not rows."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= limit:
            yield run
            run, size = [], 0
    if run:
        yield run


class PieceCounter:
    """Token counts of texts; remembers the counts of pieces it has seen."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self.memo = Memo(self._counts)

    def _counts(self, pieces: list[str]) -> Iterator[int]:
        for i in range(0, len(pieces), 50_000):
            yield from map(len, self._tokenizer.encode_batch_fast(pieces[i:i + 50_000], add_special_tokens=False))

    def count(self, texts: list[str]) -> list[int]:
        pieces = [divide(text) for text in texts]
        distinct = list(set().union(*pieces))
        known = dict(zip(distinct, self.memo.values(distinct)))
        return [sum(map(known.__getitem__, text)) for text in pieces]


_COUNTERS: dict[str, PieceCounter] = {}  # one per worker process; only the pieces are forgotten between tasks


def _counted(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    if tokenizer not in _COUNTERS:
        _COUNTERS[tokenizer] = PieceCounter(tokenizer)
    counter = _COUNTERS[tokenizer]
    with forgetting(counter.memo):
        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column("text"))
            counts = [n for run in by_size(texts) for n in counter.count(run)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"),
                                   "n_tokens": pa.array(counts, pa.int64())})


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer`` is the path of a byte-level tokenizer file that every executor
    can open.  No start or end tokens are counted; the strings of special tokens
    count as that token, as the tokenizer has it.  A missing text has no bytes
    and no tokens.  Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = sized.mapInArrow(lambda batches: _counted(batches, tokenizer),
                               f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
