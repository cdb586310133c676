"""Document operators against plain versions on small rows made up for these tests.

The rows include missing ids, missing and empty texts, very long words, repeated rows and an
extra column whose name the operators use themselves.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeshift.llm import (archive, exact_duplicates, line_templates, mixing, near_duplicates, packing, personal_data,
                           quality, token_counts, url_rules)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"
WORDS = "the of and river stone cloud winter letter garden market silver window doctor engine".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice("abcdefgh") * (pick.random() < .3) for _ in range(n))


def rows() -> list[tuple]:
    base = prose(1, 120).split()
    texts = [None, "", "  \n\t", "One", "one two three", "x" * 50_000, prose(2, 3000), " ".join(base)]
    for k in range(12):  # a chain of near copies
        base = base.copy()
        base[(k * 9) % 120] = f"changed{k}"
        texts.append(" ".join(base))
    texts += [" ".join(base).replace(" ", "\n"), "Call +1 (555) 010-9999 or mail a@b.example, c@d.example_x@y.example",
              "4111 1111 1111 1111 and 10.0.0.1.256.1.1.1 and 1.2.3.4", "<|endoftext|> a   b \n c  ", "ﬁ Å é 漢字 🙂 ok"]
    found = [(i, t, "en", "s" + str(i % 3), len(t or ""), "mine") for i, t in enumerate(texts)]
    return [*found, found[9], (None, prose(3, 40), None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, text, *_ in rows():
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
        if i is not None:
            sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {i: r["component_id"] for i, r in found.items() if i is not None} == group
    assert all(found[i]["n_shingles"] == len(s) and found[i]["kept"] == (group[i] == i) for i, s in sets.items())


def test_signatures_estimate_similarity():
    numbers = np.random.default_rng(0).integers(0, 2 ** 63, 3000).astype(np.uint64)
    for n in (40, 1000):
        same = [np.mean(near_duplicates.super_minhash(numbers[k:k + n]) == near_duplicates.super_minhash(
            numbers[k + n // 5:k + n + n // 5])) for k in range(0, 1500, 50)]
        assert abs(np.mean(same) - 4 / 6) < 0.03


def test_exact_duplicates_match_grouping(docs):
    groups: dict[str, list] = {}
    for i, text, *_ in rows():
        groups.setdefault("".join(words(text)), []).append((-len(text or ""), i if i is not None else 2 ** 63))
    for r in exact_duplicates.exact_duplicate_groups(docs).where("doc_id is not null").collect():
        text = next(t for i, t, *_ in rows() if i == r["doc_id"])
        members = groups["".join(words(text))]
        assert (r["keep_id"], r["group_size"]) == (min(members)[1], len(members))
        assert r["kept"] == (r["doc_id"] == r["keep_id"])
        assert r["text_sha256"] == hashlib.sha256("".join(words(text)).encode()).hexdigest()


def test_base_measures_match_plain_counts(docs, spark):
    again = prose(5, 30)
    more = spark.createDataFrame([(100, f"{again} x {again}\n$$ |\n$$ |\n\n\n{again}", "en", "s", 1, "")], SCHEMA)
    texts = {i: t for i, t, *_ in [*rows(), *more.collect()]}
    for r in quality.score_quality(docs.union(more)).where("doc_id is not null").collect():
        text = texts[r["doc_id"]] or ""
        w = words(text)
        windows = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        covered = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_spans_match_plain_search(docs):
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        luhn = sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": all(int(x) < 256 for x in value.split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]
    texts = {i: t or "" for i, t, *_ in rows()}
    for r in personal_data.find_personal_data(docs).where("doc_id is not null").collect():
        found = sorted((m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(kinds.items())
                       for m in re.finditer(p, texts[r["doc_id"]]) if holds(kind, m[0]))
        listed = [f"{kind}:{a}:{b}" for a, _, b, kind in found]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r["spans"].split(","))


def test_numbers_beside_other_fields_are_found(spark):
    # The numbers are made up for this test.
    texts = ["ssn 123-45-6789 10.0.0.1", "10.0.0.1 call (555) 010-9999 10.0.0.1", "ssn 123-45-6789 987-65-4322"]
    docs = spark.createDataFrame([(k, t, None, None, 1, "") for k, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r["spans"].split(",") for r in personal_data.find_personal_data(docs).collect()}
    for k, number in enumerate(["123-45-6789", "555) 010-9999", "987-65-4322"]):
        at = texts[k].index(number)
        assert f"number:{at}:{at + len(number)}" in found[k]
    assert "ip:16:24" in found[0]


def test_selector_is_right_on_unseen_examples(spark):
    model, assembler, thresholds = personal_data.train_selector(spark)
    held = personal_data._scored(model, assembler, personal_data.made_up_examples(spark).where("fold = 0")).toPandas()
    chosen = held["score"] >= held["kind"].map(thresholds)
    assert held["label"][chosen].mean() > 0.95 and chosen[held["label"] == 1].mean() > 0.8


def test_packing_keeps_every_token(docs):
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    found = packing.pack_documents(docs, tokenizer).toPandas()
    encoder = Tokenizer.from_file(tokenizer)
    for i, text, *_ in rows()[:-2]:
        ids = np.array(encoder.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        for r in found[found["doc_id"] == i].itertuples():
            assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
    placed = found.sort_values(["sequence_id", "offset"]).groupby("sequence_id")["length"]
    assert (placed.cumsum() - found["length"] == found["offset"]).all() and placed.sum().max() <= 4096


def test_word_encoder_matches_the_tokenizer():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    parts = ["a", "Z", "s", "'", "'S", "'ll", ".", ",", "!", " ", "\n", "\t", "\u00a0", "\u0301", "\u0307", "I", "İ", "Σ", "É", "1",
             "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "漢", "🙂", "\x00", "\x85", "ﬁ", "word"]
    pick = random.Random(1)
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(5000)]
    encoder = packing.WordEncoder(path)
    found = [ids.tolist() for run in packing.slices(pa.array([*texts, None]), 9000) for ids in encoder.encode(run)]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert found == [*[x.ids for x in expected], []]


def test_marks_that_join_small_letters_only_keep_their_tokens():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    texts = ["H\u0331", "aT\u0308b", "J\u030c", "W\u030a", "h\u0331", "\u00c9a", "\u00e9,"]
    expected = [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in packing.WordEncoder(path).encode(pa.array(texts))] == expected


def test_plain_words_are_encoded_together(monkeypatch):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyzäéß", k=9)) for _ in range(1000)]
    encoder, alone = packing.WordEncoder(path), []
    single = encoder._single
    monkeypatch.setattr(encoder, "_single", lambda some: single(alone.extend(some) or some))
    found, = encoder.encode(pa.array([" ".join([*words, "x1"])]))
    assert found.tolist() == Tokenizer.from_file(path).encode(" ".join([*words, "x1"]), add_special_tokens=False).ids
    assert alone == ["x1"]


def test_best_fit_respects_every_capacity():
    lengths = np.random.default_rng(1).integers(1, 60, 500)
    sequence, _ = packing.best_fit(lengths, packing.Capacity(100, 4, 4000))
    for s in set(sequence):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 4 and (own ** 2).sum() <= 4000


def test_packing_fills_sequences_of_sorted_tables(spark):
    pieces = spark.range(0, 40_000, 1, 2).selectExpr(
        "id AS doc_id", "0 AS piece", "0L AS start", "IF(id < 20000, 2500L, 1500L) AS length", "0L AS ids_crc32")
    found = packing.pack_pieces(pieces).toPandas()
    assert len(found) == 40_000 and found.groupby("sequence_id")["length"].sum().max() <= 4096
    assert found["sequence_id"].nunique() < 20_400


def test_token_counts_match_the_tokenizer(docs):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    encoder = Tokenizer.from_file(path)
    texts = {i: t or "" for i, t, *_ in rows()}
    for r in token_counts.count_tokens(docs, path).collect():
        assert r["n_tokens"] == len(encoder.encode(texts[r["doc_id"]], add_special_tokens=False).ids)
        assert r["n_bytes"] == len(texts[r["doc_id"]].encode())


def test_mixture_meets_targets_and_agrees_with_itself(spark):
    docs = spark.createDataFrame([(i, prose(i, 5 + i % 90), "en", ["a", "b", None][i % 3], 1, "") for i in range(900)], SCHEMA)
    plan = mixing.mixing_plan(docs).toPandas()
    for _, own in plan.groupby("source", dropna=False):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 100 and own["copies"].max() <= 3
    again = mixing.mixing_plan(docs.repartition(7)).toPandas()
    assert dict(zip(plan["doc_id"], plan["copies"])) == dict(zip(again["doc_id"], again["copies"]))
    assert mixing.mix_sources(docs).count() == plan["copies"].sum()


def test_targets_are_capped_and_reshared():
    assert mixing.targets([10, 100, 0], [5, 2, 1]) == [30.0, 80.0, 0.0]


def test_rounding_keeps_expected_shares():
    words_, random_ = np.array([90., 50., 20., 7., 3.]), np.random.default_rng(3)
    drawn = np.array([mixing.settle(np.full(5, .4), words_, random_) for _ in range(6000)])
    assert np.allclose(drawn.mean(0), .4, atol=.03) and np.allclose(drawn @ words_, .4 * words_.sum())


def test_recurring_lines_stay_in_one_document(spark):
    line, other = "Order 1234 was sent on 2024-01-02 to the store", "Order 99 was sent on 2023-11-30 to the store"
    own = [prose(k, 30) for k in range(4)]
    docs = spark.createDataFrame([(2, f"{own[0]}\n{line}\nshort", None, None, 1, ""), (1, f"{other}\n{own[1]}", None, None, 1, ""),
                                  (3, line, None, None, 1, ""), (4, None, None, None, None, ""), (5, own[2], None, None, 1, "")], SCHEMA)
    found = {r["doc_id"]: r for r in line_templates.remove_recurring_lines(docs).collect()}
    assert found[2]["text"] == f"{own[0]}\nshort" and found[1]["text"] == f"{other}\n{own[1]}"
    assert not found[3]["kept"] and found[4]["text"] is None and found[5]["text"] == own[2] and found[5]["kept"]


def test_tokens_with_digits_become_placeholders(spark):
    lines = ["", " ", "no digits\there", "a\x0bb\x0cc\rd", "7", "x7y z", "on 3 May, item-12\tcosts  £5", "é9 ٣ ü", "\u00a01 a\u00a0b"]
    found = spark.createDataFrame([(line,) for line in [*lines, None]], "line string").select(
        "line", line_templates._tokens(F.col("line")).alias("tokens")).collect()
    for line, tokens in found:
        words = None if line is None else [w for w in re.split(r"[\x20\x09-\x0D]+", line) if w]
        assert tokens == (words and [line_templates.PLACEHOLDER if re.search("[0-9]", w) else w for w in words])


def test_other_lines_of_a_leaf_do_not_hide_a_template(spark):
    def notice(name: str, word: str) -> str:
        return f"Thank you for reading this page by {name} and please send all your questions and {word} to our friendly office"
    other = "Thank you for " + " ".join(f"other{k}" for k in range(len(notice("a", "b").split()) - 3))
    numbers = ["Sums of all " + " ".join(str(k * n) for k in range(1, 18)) + f" {word} end" for n, word in ((3, "red"), (7, "blue"))]
    texts = [notice("Ann", "letters"), other, notice("Bob", "letters"), notice("Cleo", "remarks"), *numbers]
    own = [prose(k, 30) for k in range(len(texts))]
    docs = spark.createDataFrame([(k, f"{own[k]}\n{t}", None, None, 1, "") for k, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r["n_dropped"] for r in line_templates.remove_recurring_lines(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 1, 3: 1, 4: 0, 5: 0}


def test_short_lines_go_only_as_common_footers(spark):
    # Made-up footers, and speech that as many documents have in their midst.
    footers = {"All rights reserved.": 16, "Some rights reserved.": 15, "Released under the MIT License.": 4, "Written at the old market.": 3}
    speech = ["Yes.", "No, not today."]
    docs = spark.createDataFrame([(100 * n + k, "\n".join([prose(100 * n + k, 30), *speech, prose(k, 9), str(k), line]), None, None, 1, "")
                                  for line, n in footers.items() for k in range(n)]
                                 + [(9000 + k, f"{prose(k, 20)}\nYes.", None, None, 1, "") for k in range(70)], SCHEMA)
    text = "\n".join(r["text"] for r in line_templates.remove_recurring_lines(docs).collect())
    assert [text.count(line) for line in footers] == [1, 15, 1, 3]
    assert [len(re.findall(rf"^{re.escape(line)}$", text, re.M)) for line in speech] == [sum(footers.values()) + 70, sum(footers.values())]


def test_lines_in_a_common_frame_stay(spark):
    frame = "The council met in the hall {} before the vote {}"
    texts = [frame.format("bridge repairs began", "with new steel"), frame.format("school meals ended", "for lack of"),
             frame.format("bridge repairs began", "with old steel")]
    docs = spark.createDataFrame([(k, f"{prose(k, 30)}\n{t}", None, None, 1, "") for k, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r["n_dropped"] for r in line_templates.remove_recurring_lines(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 1}  # only the last one says nearly the same as an earlier one


def test_documents_stay_if_any_line_is_their_own(spark):
    notice = "You may copy this text under the usual terms"
    texts = [f"{notice}\nYes.\nNo.", f"{notice}\nMilk\nBread\nYes.", f"{notice}\nNo.\n--\nYes.", f"{notice}\nRoom 4", f"{notice}\nRoom 5", "No."]
    docs = spark.createDataFrame([(k, t, None, None, 1, "") for k, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: (r["text"], r["kept"]) for r in line_templates.remove_recurring_lines(docs).collect()}
    assert found == {0: (texts[0], True), 1: ("Milk\nBread\nYes.", True), 2: ("No.\n--\nYes.", False), 3: ("Room 4", True),
                     4: ("Room 5", True), 5: ("No.", True)}


def test_archive_returns_every_page(spark, scratch):
    big = "WARC/1.1\r\n\r\n é" * 200
    pages = [(1, "http://a b/\r\n", big), (7, None, big), (3, "x", "small"), (4, "x", "small"), (5, "y", None), (None, "z", big)]
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    found = {r["page_id"]: r for r in archive.resolve_revisits(archive.read_archive(spark, f"{scratch}/warc")).collect()}
    assert all(bytes(found[i]["payload"]) == (html or "").encode() for i, _, html in pages)
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("revisit", 7), **{i: ("response", None) for i in (7, 3, 4, 5, None)}}


def test_url_rules_longest_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/en/1", "block")], "host string, path string, verdict string")
    urls = ["http://www.Example.ORG/en/17?x", "http://example.org/en/2", "https://org", "ftp://badexample.org/en/1", "no address", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules, "block").collect()}
    assert found == {0: ("example.org/en/1", "block"), 1: ("org/", "allow"), 2: (None, "block"), 3: ("org/", "allow"),
                     4: (None, "block"), 5: (None, "block")}


def test_empty_tables_give_empty_results(empty, spark):
    tokenizers = os.environ["TOKENIZER_DIR"]
    for found in (near_duplicates.near_duplicate_groups(empty), exact_duplicates.exact_duplicate_groups(empty),
                  quality.keep_good_documents(empty), line_templates.remove_recurring_lines(empty),
                  personal_data.find_personal_data(empty), mixing.mix_sources(empty),
                  packing.pack_documents(empty, f"{tokenizers}/word_bpe_49k.json"),
                  token_counts.count_tokens(empty, f"{tokenizers}/byte_bpe_50k.json")):
        assert found.count() == 0


def test_filters_keep_columns_of_any_name(docs):
    named = docs.selectExpr("*", "1 AS id", "2 AS hash", "3 AS copies", "4 AS copy", "5 AS of", "6 AS lines", "7 AS node")
    for keep in (quality.keep_good_documents, mixing.mix_sources, near_duplicates.drop_near_duplicates):
        found = keep(named)
        assert found.columns == named.columns and {tuple(r)[6:] for r in found.collect()} <= {(1, 2, 3, 4, 5, 6, 7)}
