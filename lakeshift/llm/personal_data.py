"""Find personal data and credentials in texts.

E-mail addresses, network addresses, card and phone numbers follow from exact
patterns and checks.  For everything else, generous patterns propose spans that
may overlap: groups of digits, and codes that mix letters and digits.  Boosted
trees judge each by its format and by what stands before it, and a threshold per
kind, set on examples that the trees have not seen, selects those to redact.

The trees are trained on examples that are made up here from formats, as few
texts come with labels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import let, store

# Patterns start only where a run of their characters starts, or where the last
# match ended (\G), and never give back what they took: long runs cost no more than short ones.
_MAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Proposed spans: digits in groups, and codes of letters and digits.
_NUMBER = r"(?<![0-9A-Za-z])[0-9][\x20().0-9-]{5,}[0-9]"
#: Groups within such a run: it may hold several numbers.
_GROUP = r"(?<![0-9])(?:[0-9]++\)\x20?[0-9-]{3,}[0-9]|[0-9][0-9-]{5,}[0-9])"
_CODE = r"(?<![A-Za-z0-9])(?:[A-Za-z]++[0-9]|[0-9]++[A-Za-z])[A-Za-z0-9]{6,}+"

KINDS = ["email", "ip", "card", "phone"]
PROPOSED = ["number", "code"]
CONTEXT = 16
#: Made-up examples for the trees; a quarter sets the thresholds.
EXAMPLES = 6000
PRECISION = 0.98
_RUN = 256


def _ends(lengths: Column) -> Column:
    """Running totals of an array, in runs so that long arrays take no quadratic time."""
    def total(a: Column) -> Column:
        return F.aggregate(a, F.lit(0), lambda s, x: s + x)
    starts = F.sequence(F.lit(0), F.size(lengths) - 1, F.lit(_RUN))
    sums = F.transform(starts, lambda at: total(F.slice(lengths, at + 1, _RUN)))
    bases = let(sums, lambda s: F.transform(s, lambda _, i: total(F.slice(s, F.lit(1), i))))
    return let(bases, lambda b: F.transform(lengths, lambda _, i: F.get(b, F.floor(i / _RUN).cast("int")) + total(
        F.slice(lengths, F.floor(i / _RUN).cast("int") * _RUN + 1, i % _RUN + 1))))


def spans(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost matches as structs of start, end, order of the kind, kind, value and what stands before."""
    def place(found: Column, gaps: Column) -> Column:
        ends = _ends(F.transform(found, lambda m, i: F.length(F.get(gaps, i)) + F.length(m)))
        return F.zip_with(F.zip_with(found, ends, lambda m, e: F.struct(m.alias("m"), e.alias("e"))),
                          F.slice(gaps, F.lit(1), F.size(found)), lambda x, gap: F.struct(
            (x["e"] - F.length(x["m"])).alias("start"), x["e"].alias("end"),
            F.lit([*KINDS, *PROPOSED].index(kind)).alias("order"), F.lit(kind).alias("kind"), x["m"].alias("value"),
            F.right(gap, F.lit(CONTEXT)).alias("before")))
    none = F.array().cast("array<struct<start:int,end:int,order:int,kind:string,value:string,before:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) == 0, none).otherwise(let(F.split(text, pattern, -1), lambda gaps: place(found, gaps))))


def _numbers(text: Column) -> Column:
    """Runs of digits in groups, and the single numbers within those that hold more."""
    def within(run: Column) -> Column:
        shorter = F.filter(spans(run["value"], _GROUP, "number"), lambda x: F.length(x["value"]) < F.length(run["value"]))
        return F.transform(shorter, lambda x: F.struct(
            (run["start"] + x["start"]).alias("start"), (run["start"] + x["end"]).alias("end"), x["order"].alias("order"),
            x["kind"].alias("kind"), x["value"].alias("value"),
            F.right(F.concat(run["before"], F.substring(run["value"], F.lit(1), x["start"])), F.lit(CONTEXT)).alias("before")))
    return let(spans(text, _NUMBER, "number"), lambda runs: F.concat(
        runs, F.flatten(F.transform(F.filter(runs, lambda run: run["value"].rlike("[^0-9-]")), within))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _base_spans(text: Column) -> Column:
    def card(x: Column) -> Column:
        return let(_digits(x["value"]), lambda d: F.length(d).between(14, 19) & F.when(
            F.length(d).between(14, 19), _passes_luhn(d)).otherwise(False))
    ip = F.filter(spans(text, _IP, "ip"), lambda x: x["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
    phone = F.filter(spans(text, _PHONE, "phone"), lambda x: F.length(_digits(x["value"])).between(10, 15))
    return F.concat(spans(text, _MAIL, "email"), ip, F.filter(spans(text, _CARD, "card"), card), phone)


def _features(value: Column, before: Column) -> dict[str, Column]:
    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / F.length(value)
    hint = F.lower(before)
    return {
        "length": F.length(value).cast("double"), "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "hex": share("[0-9a-f]"), "changes": share("[0-9][A-Za-z]|[A-Za-z][0-9]"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))).cast("double"),
        "groups": F.regexp_count(value, F.lit("[0-9]+")).cast("double"),
        "bracket": value.contains(")").cast("double"),
        "secret": hint.rlike("pass|pwd|token|secret|key|auth").cast("double"),
        "person": hint.rlike("ssn|social|passport|phone|tel|call|account|iban|patient").cast("double"),
        "assigned": before.rlike("""[=:]\\s*["']?$""").cast("double"),
    }


def made_up_examples(spark: SparkSession, n: int = EXAMPLES) -> DataFrame:
    """``kind, value, before, label``: made-up spans in the formats of private and of harmless ones."""
    def pick(*options: str, salt: int) -> Column:
        return F.element_at(F.array(*map(F.lit, options)), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(options))) + 1).cast("int"))

    def digits(k: int, salt: int) -> Column:
        return F.lpad(F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10 ** k)).cast("string"), k, "0")
    noise = F.sha2(F.col("id").cast("string"), 256)
    capitals = F.translate(F.upper(noise), "01", "XZ")
    plain = pick("of the ", "and ", "in ", "see ", "version ", "page ", "from ", "was ", salt=1)
    year = F.concat(pick("19", "20", salt=2), digits(2, 3))
    formats = [
        ("code", 1, F.substring(noise, 1, 18), pick("password=", "pwd: ", "secret=", salt=4)),
        ("code", 1, F.substring(noise, 1, 40), pick('token = "', "auth_key=", "of ", salt=5)),
        ("code", 1, F.concat(F.lit("AKIA"), F.substring(capitals, 1, 16)), plain),
        ("code", 0, F.concat(pick("page", "figure", "table", "version", "chapter", salt=6), digits(4, 7)), plain),
        ("code", 0, F.concat(digits(4, 8), pick("pixels", "metres", "dollars", "members", salt=9)), plain),
        ("number", 1, F.concat(digits(3, 10), F.lit("-"), digits(2, 11), F.lit("-"), digits(4, 12)),
         pick("ssn ", "social security ", "of ", salt=13)),
        ("number", 1, F.concat(digits(3, 14), F.lit(") "), digits(3, 15), F.lit("-"), digits(4, 16)),
         pick("call (", "tel (", "phone (", "at (", salt=17)),
        ("number", 0, F.concat(year, F.lit("-"), digits(2, 18), F.lit("-"), digits(2, 19)), plain),
        ("number", 0, F.concat(year, F.lit(" - "), year), plain),
        ("number", 0, digits(8, 20), plain),
        ("number", 0, F.concat(digits(1, 21), F.lit("."), digits(3, 22), F.lit("."), digits(3, 23)), plain),
    ]
    rows = [F.struct(F.lit(kind).alias("kind"), value.alias("value"), before.alias("before"),
                     F.lit(float(label)).alias("label")) for kind, label, value, before in formats]
    return (spark.range(0, -(-n // len(formats)), 1, 2).select("id", F.explode(F.array(*rows)).alias("x"))
            .select("x.*", F.pmod(F.xxhash64("id", F.lit(0)), F.lit(4)).alias("fold")))


def _scored(model: PipelineModel | GBTClassificationModel, assembler: VectorAssembler, rows: DataFrame) -> DataFrame:
    rows = rows.withColumns(_features(F.col("value"), F.col("before")))
    return (model.transform(assembler.transform(rows))
            .withColumn("score", vector_to_array("probability")[1]))


def train_selector(spark: SparkSession) -> tuple[GBTClassificationModel, VectorAssembler, dict[str, float]]:
    """Boosted trees for proposed spans, and each kind's threshold.

    A threshold is the lowest score from which on ``PRECISION`` of the held-out
    examples are private.
    """
    examples = made_up_examples(spark)
    assembler = VectorAssembler(inputCols=list(_features(F.lit(""), F.lit(""))), outputCol="features")
    known = assembler.transform(examples.where("fold > 0").withColumns(_features(F.col("value"), F.col("before"))))
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=7).fit(known.select("features", "label"))
    held = _scored(model, assembler, examples.where("fold = 0")).select("kind", F.round("score", 2).alias("score"), "label")
    # At most a hundred scores for each kind.
    table = held.groupBy("kind", "score").agg(F.sum("label").alias("private"), F.count("*").alias("n")).collect()
    thresholds = {}
    for kind in PROPOSED:
        private = total = 0
        thresholds[kind] = 1.0
        for row in sorted((r for r in table if r["kind"] == kind), key=lambda r: -r["score"]):
            private, total = private + row["private"], total + row["n"]
            if private >= PRECISION * total:
                thresholds[kind] = row["score"] - 0.005
    return model, assembler, thresholds


def _listed(found: Column) -> Column:
    order = F.array_sort(F.transform(found, lambda x: F.struct(x["start"], x["order"], x["end"], x["kind"])))
    return F.array_join(F.transform(order, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    ``spans`` lists all spans as ``kind:start:end``, comma-joined by start, in
    characters with the end exclusive.  The counts and ``base_sha256``, the digest of
    such a list, cover the spans of exact patterns only.  A missing text is empty.
    Rows may repeat; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    proposed = F.concat(_numbers(text), spans(text, _CODE, "code"))
    rows = store(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _base_spans(text).alias("base"),
                             proposed.alias("proposed")), "spans")
    model, assembler, thresholds = train_selector(docs.sparkSession)
    # What lies within an exact pattern's span needs no second opinion.
    apart = F.filter("proposed", lambda p: ~F.exists("base", lambda b: (b["start"] <= p["start"]) & (p["end"] <= b["end"])))
    candidates = rows.where(F.size("proposed") > 0).select("row", F.explode(apart).alias("x")).select("row", "x.*")
    enough = reduce(lambda a, kind: a | ((F.col("kind") == kind) & (F.col("score") >= thresholds[kind])), PROPOSED, F.lit(False))
    added = (_scored(model, assembler, candidates).where(enough).groupBy("row")
             .agg(F.collect_list(F.struct("start", "end", "order", "kind", "value", "before")).alias("added")))
    base = F.col("base")
    kinds = F.transform(base, lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return rows.join(added, "row", "left").select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.concat(base, F.coalesce("added", F.slice(base, 1, 0)))).alias("spans"))
