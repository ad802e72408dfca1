"""Finding and masking personal data, all in DataFrame functions.

Addresses, network numbers, card and phone numbers are found by pattern and checked.
Other terms of a document can give a person away without any number: corpus
co-occurrence tells how far.  For each term seen in several different texts with the
same value, wherever it stands in them, the information it gives about that value is
weighed against what is needed to name the value outright; terms above the threshold
are masked wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellcast.llm.common import documents, small_enough, text_or_empty, written
from sellcast.llm.quality_rules import WHITE_RUN, bound, words_of

_ADDRESS = "A-Za-z0-9._%+-"
#: Kind of value and its pattern.  Guards before a run and possessive runs only save
#: time: they find the same values without trying every place of a long run.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_ADDRESS}]))[{_ADDRESS}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
_MARKS = 4
_SPAN = "struct<start:int,end:int,value:string>"
_NO_SPANS = f"array<{_SPAN}>"


def matches(text: Column, pattern: Column) -> Column:
    """Leftmost matches that don't overlap, as (start, end, value) in code points."""
    def placed(found: Column) -> Column:
        parts = F.zip_with(F.split(text, pattern, -1), found, lambda gap, value: F.struct(
            F.char_length(gap).alias("gap"), F.char_length(value).alias("length"), value.alias("value")))
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(_NO_SPANS).alias("spans"))

        def step(state: Column, part: Column) -> Column:
            start = state["at"] + part["gap"]
            end = start + F.coalesce(part["length"], F.lit(0))
            span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")).cast(_SPAN)
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        return F.filter(F.aggregate(parts, begin, step)["spans"], lambda s: s["value"].isNotNull())

    none = F.array().cast(_NO_SPANS)
    return bound(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(none))


def _luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, makes the digit sum a multiple of ten."""
    def share(d: Column, i: Column) -> Column:
        n = d.cast("int")
        return F.when(i % 2 == 0, n).when(n > 4, 2 * n - 9).otherwise(2 * n)
    shares = F.transform(F.split(F.reverse(digits), ""), share)
    return F.aggregate(shares, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def find_values(text: Column) -> dict[str, Column]:
    """Checked values of every kind; a quick test spares texts that can't hold one."""
    def valid(kind: str) -> Column:
        return F.filter(matches(text, F.lit(PATTERNS[kind])), lambda s: _valid(kind, s["value"]))

    hint = {"email": text.contains("@"), "phone": text.contains("+")}
    none = F.array().cast(_NO_SPANS)
    return {kind: F.when(hint.get(kind, text.rlike("[0-9]")), valid(kind)).otherwise(none) for kind in PATTERNS}


def _beside(text: Column, span: Column, reach: int = 3, width: int = 80) -> Column:
    """Up to `reach` words on each side of a value."""
    before = F.slice(F.reverse(F.split(F.substring(text, F.greatest(span["start"] - width + 1, F.lit(1)), F.least(span["start"], F.lit(width))), WHITE_RUN)), 2, reach)
    after = F.slice(F.split(F.substring(text, span["end"] + 1, F.lit(width)), WHITE_RUN), 2, reach)
    return F.array_remove(F.array_distinct(F.concat(before, after)), "")


def _other_terms(text: Column, spans: Column) -> Column:
    """Distinct words of a text that are no part of its values."""
    rest = F.aggregate(spans, text, lambda left, span: F.replace(left, span["value"], F.lit(" ")))
    return F.array_intersect(words_of(text), words_of(rest))


def _marks(text: Column) -> Column:
    """Least hashes of three words in a row: near copies have most of them in common, different texts few or none."""
    threes = bound(words_of(text), lambda words: F.transform(words, lambda w, i: F.xxhash64(
        w, F.coalesce(F.get(words, i + 1), F.lit("")), F.coalesce(F.get(words, i + 2), F.lit("")))))
    return bound(threes, lambda hashes: F.array(*[F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(k)))) for k in range(_MARKS)]))


def revealing_terms(found: DataFrame, texts: DataFrame, threshold: float, support: int) -> DataFrame:
    """Terms that give at least `threshold` of the information that names a value."""
    spans = F.concat(*PATTERNS)
    places = found.select("key", F.explode(spans).alias("span"), "text").select(F.col("span.value").alias("value"), _beside(F.col("text"), F.col("span")).alias("terms"))
    # A value in fewer places can't have `support` passages with any term.
    often = small_enough(written(places.groupBy("value").count().where(F.col("count") >= support).select("value")), 100)
    beside = (places.join(often, "value").select("value", F.xxhash64("terms").alias("passage"), F.explode("terms").alias("term"))
              .groupBy("value", "term").agg(F.countDistinct("passage").alias("passages")))
    whole = (found.select(F.array_distinct(F.transform(spans, lambda s: s["value"])).alias("values"), _other_terms(F.col("text"), spans).alias("terms"), _marks(F.col("text")).alias("marks"))
             .select(F.explode("values").alias("value"), "terms", "marks").join(often, "value")
             .select("value", F.explode("terms").alias("term"), *[F.col("marks")[k].alias(f"mark{k}") for k in range(_MARKS)])
             .groupBy("value", "term").agg(F.count(F.lit(1)).alias("together"), F.sort_array(F.array(*[F.countDistinct(f"mark{k}") for k in range(_MARKS)]))[_MARKS // 2].alias("different")))
    pairs = written(whole.join(beside, ["value", "term"], "left")
                    .where(F.greatest("different", "passages") >= support).select("value", "term", "together"))
    if pairs.isEmpty():
        return pairs.select("term")
    n = texts.select("key").distinct().count()
    terms = small_enough(pairs.select("term").distinct(), 100)
    spread = (texts.select("key", F.explode(F.array_distinct(F.split("text", WHITE_RUN))).alias("term"))
              .join(terms, "term").groupBy("term").agg(F.countDistinct("key").alias("with_term")))
    holders = found.select("key", F.explode(F.concat(*PATTERNS)).alias("span")).groupBy(F.col("span.value").alias("value")).agg(F.countDistinct("key").alias("with_value"))
    gained = F.log2(F.col("together") * n / (F.col("with_term") * F.col("with_value")))
    return (pairs.join(spread, "term").join(holders, "value")
            .where(gained >= threshold * F.log2(n / F.col("with_value"))).where(F.col("with_value") < n).select("term").distinct())


def _term_spans(text: Column, terms: Column) -> Column:
    quoted = F.transform(terms, lambda t: F.concat(F.lit(r"(?<![^\x20\x09-\x0D])\Q"), F.replace(t, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![^\x20\x09-\x0D])")))
    return F.sort_array(F.flatten(F.transform(quoted, lambda p: matches(text, p))))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.9, support: int = 3) -> DataFrame:
    """Personal data of every document.

    Returns a row per input row: doc_id, text (null as empty), one array of (start,
    end, value) for each kind - email, ip, card, phone - and for revealing terms.
    A term needs `support` different texts that hold it with one value, or passages
    with it beside the value, so copies of a document reveal nothing new.  Texts without personal data have empty arrays;
    repeated rows are each treated alike; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")).withColumn("key", F.xxhash64("text"))
    spans = texts.select("doc_id", "text", "key", *[c.alias(k) for k, c in find_values(F.col("text")).items()])
    found = written(spans.where(F.size(F.concat(*PATTERNS)) > 0).dropDuplicates(["key"]))
    terms = written(revealing_terms(found, texts, threshold, support))
    none = F.array().cast(_NO_SPANS)
    if terms.isEmpty():
        return spans.drop("key").withColumn(TERM, none)
    held = (texts.select("key", F.explode(F.array_distinct(F.split("text", WHITE_RUN))).alias("term"))
            .join(small_enough(terms, 100), "term").groupBy("key").agg(F.collect_set("term").alias("terms")))
    return (spans.join(held, "key", "left").drop("key")
            .withColumn(TERM, F.when(F.col("terms").isNotNull(), _term_spans(F.col("text"), F.col("terms"))).otherwise(none)).drop("terms"))


def mask(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents, same columns, with personal data replaced by its kind in brackets.

    Where spans overlap, the one that starts first is replaced, of those the longest.
    Null texts stay null.
    """
    def whole(row: Column) -> Column:
        def step(state: Column, span: Column) -> Column:
            more = F.struct(span["end"].alias("at"), F.concat(state["out"], F.substring(row["text"], state["at"] + 1, span["start"] - state["at"]), span["mark"]).alias("out"))
            return F.when(span["start"] >= state["at"], more).otherwise(state)
        def marked(kind: str) -> Column:
            return F.transform(row[kind], lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("last"),
                                                             s["end"].alias("end"), F.lit(f"[{kind.upper()}]").alias("mark")))
        begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        return F.aggregate(F.sort_array(F.concat(*map(marked, (*PATTERNS, TERM)))), begin, step, lambda s: F.concat(s["out"], F.substring(row["text"], s["at"] + 1, F.char_length(row["text"]))))

    found = personal_data(docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("body")), "row", "body", **options)
    row = F.struct("text", *PATTERNS, TERM)
    changed = F.when(F.size(F.concat(*PATTERNS, TERM)) > 0, bound(row, whole)).otherwise(F.col(f"doc_id.{text_col}"))
    return found.select(*[changed.alias(c) if c == text_col else F.col(f"doc_id.`{c}`").alias(c) for c in docs.columns])


def document_private_data(spark: SparkSession, base: str) -> DataFrame:
    """Count and places of personal data in all documents."""
    found = personal_data(documents(spark, base))

    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    def places(kinds: tuple[str, ...]) -> Column:
        return F.array_join(F.concat(*map(named, kinds)), ",")

    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
                        F.sha2(places(tuple(PATTERNS)), 256).alias("base_sha256"), places((*PATTERNS, TERM)).alias("spans"))
