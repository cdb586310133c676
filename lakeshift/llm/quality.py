"""Text quality: base checks, and distance from the language's usual histograms.

A document's characters by class, and its share of each of the language's most
common words, are compared with the averages of all documents of that language
by the Jensen-Shannon distance.  Text that no person wrote as prose, such as
symbol noise, shouting or tables, lies far off in both.  Short texts say too
little for a histogram and aren't judged by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import WHITE, WORD, broadcast_narrow, let, store

#: The most frequent words of each language that has a reference.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "des", "auf"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "las", "por", "un"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "que", "est", "dans"],
}
#: Bins of a word histogram: the common words and all others.
WORD_BINS = 13
#: Classes of characters, each counted in what the ones before it leave over.
CLASSES = {"white": WHITE, "lower": "[a-z]+", "upper": "[A-Z]+", "letter": r"\p{L}+", "digit": "[0-9]+",
           "symbol": "[#*$%&|<>]+", "mark": r"""[.,;:!?'"()-]+"""}
LEAST_WORDS, REPEAT_PERCENT, WINDOW = 20, 30, 8
#: From this many words on, a document is held against the references.
JUDGED_WORDS = 60
#: A document is rejected when it is beyond both.
MOST_CLASS_DISTANCE, MOST_WORD_DISTANCE = 0.13, 0.2


def _class_counts(text: Column) -> Column:
    """Array of the characters in each class, the rest last."""
    def count(rest: Column, patterns: list[str], found: list[Column]) -> Column:
        if not patterns:
            return F.array(*found, F.length(rest))
        return let(F.regexp_replace(rest, patterns[0], ""),
                   lambda left: count(left, patterns[1:], [*found, F.length(rest) - F.length(left)]))
    return count(text, list(CLASSES.values()), [])


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight that occur twice or more in the text."""
    last = F.size(words) - WINDOW

    def covered(starts: Column) -> Column:
        # A window covers what the next repeated one doesn't.
        steps = F.transform(starts, lambda at, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    def repeats(windows: Column) -> Column:
        order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        twice = let(order, lambda o: F.filter(o, lambda x, i: (
            F.coalesce(F.get(o, i + 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(o, i - 1)["h"] == x["h"], F.lit(False)))))
        starts = F.array_sort(F.transform(twice, lambda x: x["at"]))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(starts, covered)).otherwise(0)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))
    return F.when(last < 1, 0).otherwise(let(windows, repeats))


def _common_counts(words: Column, lang: Column) -> Column:
    """Occurrences of the language's common words, in their order; null for other languages."""
    def count(common: list[str]) -> Column:
        listed = F.array(*map(F.lit, common))
        found = F.filter(F.transform(F.filter(words, lambda w: F.length(w) <= max(map(len, common))), F.lower),
                         lambda w: F.array_contains(listed, w))
        return let(found, lambda f: F.array(*[F.size(f) - F.size(F.array_remove(f, w)) for w in common]))
    chosen = F.lit(None).cast("array<int>")
    for code, common in COMMON_WORDS.items():
        chosen = F.when(lang == code, count(common)).otherwise(chosen)
    return chosen


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, from 0 (equal) to 1 (nothing in common)."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2))


def _measured(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    facts = let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), _repeated_words(words).cast("long").alias("n_repeat_words"),
        _common_counts(words, F.col("lang")).alias("common")))
    rows = docs.select("doc_id", "lang", F.xxhash64("text").alias("text_hash"), _class_counts(text).alias("classes"),
                       let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                       facts.alias("facts"))
    count = {name: F.col("classes")[i] for i, name in enumerate(CLASSES)}
    total = F.aggregate("classes", F.lit(0), lambda a, x: a + x)
    rest = F.col("facts.n_words") - F.aggregate("facts.common", F.lit(0), lambda a, x: a + x)
    return rows.select(
        "doc_id", "lang", "text_hash", "facts.n_words", (total - count["white"]).cast("long").alias("word_chars"),
        count["symbol"].cast("long").alias("n_symbols"), "n_dup_lines", "facts.n_repeat_words",
        F.transform("classes", lambda n: n / F.greatest(total, F.lit(1))).alias("class_shares"),
        F.transform(F.concat("facts.common", F.array(rest)),
                    lambda n: n / F.greatest("facts.n_words", F.lit(1))).alias("word_shares"))


def score_quality(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, distances and ``base_failed``, ``kept``.

    Columns: ``doc_id, text_hash, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, class_distance, word_distance, base_failed, kept``.  A missing text
    is empty and fails.  Languages without a list of common words, and texts of
    fewer than ``JUDGED_WORDS``, have no distances and need only pass the base
    checks.  The references are averages over all documents that pass these.
    """
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words")))
    rows = store(_measured(docs).withColumn("base_failed", failed), "measured")
    judged = "not base_failed and word_shares is not null and n_words >= {}".format(JUDGED_WORDS)
    # One row for each language in COMMON_WORDS at most.
    references = (rows.where(judged).groupBy("lang").agg(
        F.array(*[F.avg(F.col("class_shares")[i]) for i in range(len(CLASSES) + 1)]).alias("usual_classes"),
        F.array(*[F.avg(F.col("word_shares")[i]) for i in range(WORD_BINS)]).alias("usual_words")))
    held = F.expr(judged)
    scored = rows.join(F.broadcast(references), "lang", "left").withColumns({
        "class_distance": F.when(held, _distance(F.col("class_shares"), F.col("usual_classes"))),
        "word_distance": F.when(held, _distance(F.col("word_shares"), F.col("usual_words")))})
    far = (F.col("class_distance") > MOST_CLASS_DISTANCE) & (F.col("word_distance") > MOST_WORD_DISTANCE)
    return scored.select("doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "class_distance", "word_distance", "base_failed",
                         (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`score_quality` rejects, all columns kept."""
    rejected = (score_quality(docs).where("not kept")
                .select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct())
    rejected = broadcast_narrow(rejected, 16)
    same = docs["doc_id"].eqNullSafe(rejected["id"]) & (F.xxhash64(docs["text"]) == rejected["hash"])
    return docs.join(rejected, same, "left_anti")
