"""Remove lines that recur across documents, by a fixed-depth template tree.

Log parsers find templates by a tree of fixed depth: a line's number of tokens
leads to its branch and its first tokens to its leaf.  Fields that vary are
generalised on two levels.  Tokens with digits become a placeholder, so lines
that differ in dates, amounts or ids are one template.  Within a leaf, the rest
of a long line is cut into blocks.  Lines that share two blocks are compared word by
word, and are one template if nearly all words agree, whatever else the leaf holds.

A template that occurs in several documents is dropped from all but the one with
the smallest id.  Short lines repeat by chance and in dialogue.  They are templates only
if a share of all documents has them, nearly always as a heading or at the end.
Everything that is shuffled to find templates is a few numbers per line; hot lines are
reduced before the shuffle.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import let, store

PLACEHOLDER = "<*>"
#: A space and a token with a digit, once all white space is spaces.  Classes of few ranges match fastest.
VARIABLE = " [^0-9 ]*+[0-9][^ ]*+"
#: From this many tokens on, a line in two documents is a template.
LONG_TOKENS = 6
#: A shorter line needs this many tokens, this share of all documents, and this share of its own documents in
#: which it is the first line or one of the last two.  Each token fewer also doubles the least number of documents.
SHORT_TOKENS, SHORT_SHARE, EDGE_SHARE = 3, 0.001, 0.9
#: Share of words, outside the variable fields, that lines of a template have in common.
WORD_SHARE = 0.8
DEPTH = 3
BLOCKS = 4
#: From this many tokens on, lines are compared by their blocks.
BLOCK_TOKENS = DEPTH + 3 * BLOCKS

_NO_ID = 2 ** 63 - 1  # documents without an id count as one


def _tokens(line: Column) -> Column:
    spaced = F.concat(F.lit(" "), F.regexp_replace(line, r"[\t-\r]", " "))
    # Many lines have no digit; looking for one takes far less time than trying the pattern at each word.
    general = let(spaced, lambda text: F.when(text.rlike("[0-9]"), F.regexp_replace(text, VARIABLE, f" {PLACEHOLDER}"))
                  .otherwise(text))
    return F.array_remove(F.split(general, " "), "")


def _parsed(line: Column, tokens: Column) -> Column:
    """A line's place in the tree: the digest of all its tokens, and for long lines the leaf and the digests of its blocks."""
    def digest(part: Column) -> Column:
        # Placeholders alone say nothing about what lines share.
        return F.when(F.exists(part, lambda token: token != PLACEHOLDER), F.xxhash64(part))
    n = F.size(tokens)
    width = F.ceil((n - DEPTH) / BLOCKS).cast("int")
    blocks = [F.when(n >= BLOCK_TOKENS, let(F.slice(tokens, k * width + DEPTH + 1, width), digest)) for k in range(BLOCKS)]
    # Of short lines, only those without a placeholder are surely the same text.
    plain = F.when(n < LONG_TOKENS, ~F.array_contains(tokens, PLACEHOLDER))
    return F.struct(n.alias("n"), plain.alias("plain"), F.coalesce(digest(tokens), F.xxhash64(line)).alias("whole"),
                    F.when(n >= BLOCK_TOKENS, F.xxhash64(n, F.slice(tokens, 1, DEPTH))).alias("leaf"),
                    *[b.alias(f"b{k}") for k, b in enumerate(blocks)],
                    # One byte a word is enough to compare two lines; 0 stands for a variable field.
                    F.when(n >= BLOCK_TOKENS, F.transform(tokens, lambda token: F.when(token == PLACEHOLDER, 0).otherwise(
                        F.pmod(F.xxhash64(token), F.lit(127)) + 1).cast("byte"))).alias("words"))


def _agree(words: str, model: str) -> Column:
    """Whether nearly all words of a line are those of ``model``, place by place."""
    same = F.size(F.filter(F.zip_with(words, model, lambda a, b: (a == b) & (b != 0)), lambda same: same))
    return same >= WORD_SHARE * F.size(F.filter(model, lambda word: word != 0))


def _alike(variants: DataFrame) -> DataFrame:
    """``whole, first_id`` of the lines that mostly agree with an earlier one which shares their leaf and two blocks."""
    leaves = store(variants.where("leaf is not null").groupBy("leaf")
                   .agg(F.count("*").alias("n"), F.min("first_id").alias("low"), F.max("last_id").alias("high"))
                   .where("n > 1 and low < high").select("leaf"), "shared-leaves")
    pairs = [F.when(F.col(f"b{i}").isNotNull() & F.col(f"b{j}").isNotNull(), F.xxhash64("leaf", F.lit(i), F.lit(j), f"b{i}", f"b{j}"))
             for i, j in combinations(range(BLOCKS), 2)]
    shared = store(variants.join(leaves, "leaf").select(
        "whole", "first_id", "last_id", "words", F.explode(F.array_compact(F.array(*pairs))).alias("pair")), "block-pairs")
    groups = store(shared.groupBy("pair").agg(F.min("first_id").alias("first"), F.max("last_id").alias("last"),
                                                F.min_by("words", F.struct("first_id", "whole")).alias("model"))
                   .where("first < last").select("pair", "first", "model"), "alike-lines")
    return shared.join(groups, "pair").where(_agree("words", "model")).select("whole", F.col("first").alias("first_id"))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """Lines to drop: ``id, text_hash, lines, shared`` with the positions, from 0, of a document's lines.

    ``shared`` are short lines that an earlier document has too, but too few documents
    for a template.  They stay, but aren't the document's own.
    """
    # Lines are parsed before they become rows, and by the outer form: otherwise the
    # filters on the result parse each line again.
    places = F.transform(F.split("text", "\n"), lambda line: let(_tokens(line), lambda tokens: _parsed(line, tokens)))
    lines = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), F.xxhash64("text").alias("text_hash"),
                        F.size(F.split("text", "\n")).alias("of"), F.posexplode_outer(places).alias("line", "at"))
    edge = (F.col("line") == 0) | (F.col("line") >= F.col("of") - 2)
    parsed = store(lines.where("at.n > 0").select("id", "text_hash", "line", edge.alias("edge"), "at.*"), "lines")
    least = F.greatest(F.pow(F.lit(2), LONG_TOKENS + 1 - F.col("n")), F.lit(SHORT_SHARE * docs.count()))
    short = (parsed.where(F.col("n") < LONG_TOKENS)
             .groupBy("whole", "n", "plain", "id").agg(F.max("edge").alias("edge"))
             .groupBy("whole", "n", "plain").agg(F.min("id").alias("first_id"), F.count("*").alias("documents"),
                                                 F.count_if("edge").alias("edges"))
             .select("whole", "first_id", ((F.col("n") >= SHORT_TOKENS) & (F.col("documents") >= least)
                                           & (F.col("edges") >= EDGE_SHARE * F.col("documents"))).alias("dropped"))
             .where("documents > 1 and (dropped or plain)"))
    # One row for each different long line, however many documents have it.
    variants = store(parsed.where(F.col("n") >= LONG_TOKENS).groupBy("whole").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"),
        *[F.first(c).alias(c) for c in ["leaf", "words", *[f"b{k}" for k in range(BLOCKS)]]])
        .where("first_id < last_id or leaf is not null"), "different-lines")
    same = variants.where("first_id < last_id").select("whole", "first_id")
    # Stored, so that the join shuffles both sides anew: only then can Spark split a line that very many documents have.
    long = same.union(_alike(variants)).groupBy("whole").agg(F.min("first_id").alias("first_id"), F.lit(True).alias("dropped"))
    templates = store(long.union(short), "templates")
    return (parsed.select("id", "text_hash", "line", "whole").join(templates, "whole").where("id > first_id")
            .groupBy("id", "text_hash").agg(F.collect_set(F.when(F.col("dropped"), F.col("line"))).alias("lines"),
                                            F.collect_set(F.when(~F.col("dropped"), F.col("line"))).alias("shared"))
            .where(F.size("lines") > 0))


def remove_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and ``n_lines``, ``n_dropped`` and ``kept`` added.

    ``n_chars``, if there, follows the new text.  ``kept`` is false for a document
    that lost lines and has none with a word left that earlier documents don't have.
    Missing texts stay missing, and a document without recurring lines stays as it is.
    ``doc_id`` is a long; rows that repeat an id keep the lines they share, and rows
    without an id count as one document.
    The added columns replace others of their names.
    """
    dropped = recurring_lines(docs).select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("lines").alias("_lines"),
                                           F.col("shared").alias("_shared"))
    found = docs.join(dropped, (F.coalesce("doc_id", F.lit(_NO_ID)) == F.col("_id")) & (F.xxhash64("text") == F.col("_hash")),
                      "left")

    def without(*positions: str) -> Column:
        """The text's lines, but for those at the given positions."""
        return let(F.split("text", "\n"), lambda all_: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(all_) - 1), F.concat(*positions)), lambda i: F.get(all_, i)))

    own = F.exists(without("_lines", "_shared"), lambda line: line.rlike(r"[\p{L}\p{N}]"))
    changed = F.col("_lines").isNotNull()
    out = (found.withColumn("_left", F.when(changed, without("_lines"))).withColumns({
        "n_lines": F.coalesce(F.size(F.split("text", "\n")), F.lit(0)),
        "n_dropped": F.coalesce(F.size("_lines"), F.lit(0)),
        "kept": F.when(changed, own).otherwise(True),
        "text": F.when(changed, F.array_join("_left", "\n")).otherwise(F.col("text"))}))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    added = ["n_lines", "n_dropped", "kept"]
    return out.select(*[c for c in docs.columns if c not in added], *added)
