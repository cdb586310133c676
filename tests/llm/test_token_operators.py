"""Alignment, row proofs and window packing against plain versions, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeshift.llm import row_manifest, token_alignment, window_packing
from lakeshift.llm.memo import Memo

SCHEMA = "doc_id long, text string, lang string, place string, row string"
TEXTS = [None, "", " ", "a  b ", "a \n b", "\ttab", "▁x stays out", "<|endoftext|> <s> x</s>", "漢字 🙂 é ﬁ", "x" * 3000, "tail \n",
         *[" ".join(random.Random(k).choices("river, Stone unhappily 1234 window's don't re-entry".split(), k=40 * k)) for k in range(9)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, [None, "en", "de", ""][k % 4], "p", "r") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[12], (None, "no id", "en", None, None)], SCHEMA).repartition(3)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plainly_aligned(aligner: token_alignment.TextAligner, text: str | None) -> tuple:
    """Groups and links found by comparing all pairs of byte ranges."""
    ids = (aligner._a.encode(" " + text, add_special_tokens=False).ids, aligner._b.encode(text)) if text else ([], [])
    tokens = [[vocabulary[i] for i in found] for vocabulary, found in zip((aligner._a_bytes, aligner._b_bytes), ids)]
    if not text or any(b"".join(found) != (" " + text).encode() for found in tokens):
        return 0, 0, "", {}
    a_ends, b_ends = (np.cumsum([len(t) for t in found]).tolist() for found in tokens)
    groups, i, k = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        i2, k2 = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append(",".join(map(str, ids[0][i:i2])) + "|" + ",".join(map(str, ids[1][k:k2])))
        i, k = i2, k2
    links = Counter((a, b) for a, e, t in zip(ids[0], a_ends, tokens[0]) for b, f, u in zip(ids[1], b_ends, tokens[1])
                    if max(e - len(t), f - len(u)) < min(e, f))
    return len(ids[0]), len(ids[1]), ";".join(groups), dict(links)


def test_alignment_matches_all_pairs(docs, monkeypatch):
    paths = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    aligner = token_alignment.TextAligner(*paths)
    aligned = token_alignment.align_tokens(docs, *paths)
    found = {(r["doc_id"], r["row"]): r for r in aligned.collect()}
    assert len(found) == len(TEXTS) + 2
    expected = {key: plainly_aligned(aligner, TEXTS[key[0]] if key[0] is not None else "no id") for key in found}
    for key, r in found.items():
        links = {(link["a"], link["b"]): link["n"] for link in r["links"]}
        assert (r["n_a"], r["n_b"], r["groups"], links) == expected[key]
    documents = Counter(pair for e in expected.values() for pair in e[3])
    for r in token_alignment.count_links(aligned.checkpoint()).collect():
        links = expected[r["doc_id"], r["row"]][3]
        best = sum(n for (a, b), n in links.items() if documents[a, b] == max(m for (x, _), m in documents.items() if x == a))
        assert (r["n_best"], r["count_sum"]) == (best, sum(n * documents[pair] for pair, n in links.items()))
    # Very long texts are aligned some parts at a time, with the same result.
    whole = aligner.align([TEXTS[-1]])
    monkeypatch.setattr(token_alignment, "CHARS_AT_ONCE", 50)
    parts = token_alignment._long_text(aligner, TEXTS[-1])
    assert {k: list(map(str, v)) for k, v in parts.items()} == {k: list(map(str, v)) for k, v in whole.items()}


def test_proofs_lead_to_the_root(docs, monkeypatch):
    many = docs.sparkSession.range(5000).select((F.col("id") + 100).alias("doc_id"), F.lit("x").alias("text"), F.lit("en").alias("lang"))
    rows = docs.select("doc_id", "text", "lang").union(many).select(
        "lang", "doc_id", row_manifest.row_digest("doc_id", "text").alias("digest"),
        row_manifest.row_digest("doc_id", F.upper("text")).alias("claimed"))
    found = row_manifest.prove_rows(rows, "lang", "doc_id").collect()

    def climb(digests: list[str]) -> str:
        while len(digests) > 1:
            digests = [sha256("".join(digests[i:i + 8]).encode()).hexdigest() for i in range(0, len(digests), 8)]
        return digests[0]

    trees = {}
    for r in sorted(found, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["digest"])):
        trees.setdefault(r["lang"], []).append(r["digest"])
    roots = {lang: climb(trees[lang]) for lang in trees}
    root = climb([roots[lang] for lang in (None, "", "de", "en")])
    assert len(found) == len(TEXTS) + 5002
    for r in found:
        assert (r["subroot"], r["root"]) == (roots[r["lang"]], root)
        assert (r["folded_root"] == root) == (r["digest"] == r["claimed"])


def test_missing_nodes_are_the_fewest():
    assert row_manifest.missing_nodes(range(64), 64) == []
    assert sorted(row_manifest.missing_nodes([0, 1], 20)) == [(0, k) for k in range(2, 8)] + [(1, 1), (1, 2)]


def test_windows_hold_every_token_without_padding(docs):
    path = tokenizer("word_bpe_49k.json")
    pieces = window_packing.pack_windows(docs, path, size=64).toPandas()
    encode = Tokenizer.from_file(path).encode
    of = {k: [*encode(t or "", add_special_tokens=False).ids, 1] for k, t in enumerate(TEXTS)}
    for key, group in pieces.dropna(subset="doc_id").groupby("doc_id"):
        ids = np.frombuffer(b"".join(group.sort_values("start")["ids"]), "<u4").tolist()
        assert sorted(ids) == sorted(of[key] * (2 if key == 12 else 1)) and set(group["doc_tokens"]) == {len(of[key])}
        assert all(np.frombuffer(r.ids, "<u4").tolist() == of[key][r.start:r.start + r.length] for r in group.itertuples())
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        size = group["length"].sum()
        assert size <= 64 and size & (size - 1) == 0
        assert (group["length"].cumsum() - group["length"]).tolist() == group["offset"].tolist()


def test_best_fit_takes_the_tightest_window():
    windows = window_packing.best_fit_decreasing([5, 6, 4, 2, 3], 10)
    assert sorted(map(sorted, windows)) == [[0, 4, 3], [1, 2]] or sorted(map(sorted, windows)) == [[0, 3, 4], [1, 2]]


def test_empty_tables_give_no_rows(docs):
    empty = docs.limit(0)
    assert window_packing.pack_windows(empty, tokenizer("word_bpe_49k.json")).isEmpty()
    rows = empty.select("lang", "doc_id", F.lit("").alias("digest"), F.lit("").alias("claimed"))
    assert row_manifest.prove_rows(rows, "lang", "doc_id").isEmpty()


def test_memory_is_bounded_by_bytes():
    memo = Memo(lambda keys: [key * 2 for key in keys], limit=10_000)
    for k in range(50):
        keys = [f"{k}-{i}" for i in range(100)] + ["x" * 100_000 + str(k)]
        assert memo.values(keys) == [key * 2 for key in keys]
        assert len(memo) <= 60 and all(len(key) < 200 for key in memo._known)
