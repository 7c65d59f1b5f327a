"""Personal data in documents: fixed forms, and what stands where such data stands.

Email and IP addresses, card and phone numbers have forms of their own and are the seeds. The two
words before them are patterns ("number is", "me at"). A graph of patterns and the words they
introduce is scored back and forth: a pattern is as good as its words, a word as good as its
patterns. Words of no known form that follow a trusted pattern and do not look like ordinary words are
found as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.workspace import materialize

# In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
# Possessive repeats and the look-behinds keep a search linear in runs of letters or digits.
# \G lets an address begin where the last one ended.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PARTS = r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|\z)){4}\z"
# A word with the white space before it; a number written in groups of digits is one word.
DIGITS = r"[0-9]++(?=[^\s\p{L}\p{N}]*+(?:[0-9]|\s|\z))"
WORD = rf"\s*+(?:[^\s\p{{L}}\p{{N}}+]*+\+?{DIGITS}(?:[\x20().-]{{1,3}}+{DIGITS})*+|\S++)"
# Words are told from identifiers by signs or digits within them.
PLAIN_WORD = r"\A[\p{L}\p{M}'’]*+\z"
BLOCK = 256
FIRST_LOOK = 16              # one text in so many shows which patterns are too common


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column) -> Column:
    """The sum of all values before each one, for a short array."""
    start = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("before"))
    return F.aggregate(values, start, lambda s, x: F.struct(
        (s["total"] + x).alias("total"), F.array_append(s["before"], s["total"]).alias("before")))["before"]


def running_totals(values: Column) -> Column:
    """The sum of all values before each one; done in blocks, as arrays grow by copying."""
    blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(BLOCK)),
                         lambda at: F.slice(values, at + 1, BLOCK))
    starts = _running(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda s, x: s + x)))
    return F.flatten(F.zip_with(blocks, starts, lambda b, s: F.transform(_running(b), lambda x: x + s)))


def find_spans(text: Column, pattern: str) -> Column:
    """All matches of a pattern as (start, end, value, before): code points, end exclusive,
    and up to 80 characters in front."""
    regex = F.lit(pattern)

    def place(x: Column) -> Column:
        steps = F.zip_with(x["gaps"], x["values"], lambda g, v: F.char_length(g) + F.coalesce(F.char_length(v), F.lit(0)))
        return F.filter(F.zip_with(
            F.arrays_zip(running_totals(steps).alias("at"), x["gaps"].alias("gap")), x["values"],
            lambda p, v: F.struct(
                (p["at"] + F.char_length(p["gap"])).alias("start"),
                (p["at"] + F.char_length(p["gap"]) + F.char_length(v)).alias("end"),
                v.alias("value"), F.right(p["gap"], F.lit(80)).alias("before"))), lambda s: s["value"].isNotNull())

    both = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, regex, 0).alias("values"))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    return F.when(text.rlike(pattern), _let(both, place)).otherwise(none)


def passes_luhn(digits: Column) -> Column:
    """The check sum of card numbers: every second digit from the right counts double."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substr(digits, F.char_length(digits) - at, F.lit(1)).cast("int")
        double = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(at % 2 == 1, double).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(0), F.char_length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    length = F.char_length(digits)
    return {"email": F.lit(True), "ip": value.rlike(IP_PARTS),
            "card": F.when(length.between(12, 19), passes_luhn(digits)).otherwise(False),
            "phone": length.between(9, 15)}[kind]


def _base_spans(text: Column, k: int) -> Column:
    """(start, kind, end, value, before) of the valid matches of one kind."""
    valid = F.filter(find_spans(text, FORMS[KINDS[k]]), lambda s: _valid(KINDS[k], s["value"]))
    return F.transform(valid, lambda s: F.struct(
        s["start"].alias("start"), F.lit(k).alias("kind"), s["end"].alias("end"), s["value"].alias("value"), s["before"].alias("before")))


def _listed(spans: Column) -> Column:
    """kind:start:end of (start, kind, end) structs, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def words_of(text: Column) -> Column:
    """The words of a text, as white space divides them."""
    return F.split(F.btrim(text, F.lit(" \t\r\n\x0b\x0c")), r"\s+")


def pattern_of(first: Column, second: Column) -> Column:
    """The key of two words before another. Case and the value of digits do not matter."""
    return F.xxhash64(*[F.translate(F.lower(w), "123456789", "000000000") for w in (first, second)])


def patterned_seeds(base: DataFrame) -> DataFrame:
    """(pattern, token, kind, n) of the base spans with two words before them."""
    spans = base.select(F.explode(F.concat(*KINDS)).alias("span")).select(
        "span.kind", "span.value", words_of(F.col("span.before")).alias("words"))
    return spans.where(F.size("words") > 1).select(
        pattern_of(F.element_at("words", -2), F.element_at("words", -1)).alias("pattern"), F.xxhash64("value").alias("token"), "kind") \
        .groupBy("pattern", "token", "kind").agg(F.count("*").alias("n"))


def pattern_counts(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """(doc_id, version, pattern, all): how often a text holds each of ``patterns`` before a word.

    Only texts with one of them are taken apart to rows."""
    pairs = _let(words_of(F.col("text")), lambda w: F.transform(
        F.slice(w, 2, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: pattern_of(F.get(w, i), x)))
    known = patterns.agg(F.collect_set("pattern").alias("known"))
    return texts.crossJoin(F.broadcast(known)).select("doc_id", "version", F.explode(
        _let(pairs, lambda x: F.when(F.arrays_overlap(x, "known"), x))).alias("pattern")) \
        .join(patterns.select("pattern"), "pattern", "left_semi").groupBy("doc_id", "version", "pattern").agg(F.count("*").alias("all"))


def seed_dominated(patterns: DataFrame, counts: DataFrame, least_share: float) -> DataFrame:
    """The ``patterns`` (pattern, n) whose ``n`` seeds make up ``least_share`` of the places in ``counts``."""
    return patterns.join(counts.groupBy("pattern").agg(F.sum("all").alias("all")), "pattern", "left") \
        .where(F.col("n") >= F.coalesce("all", F.lit(0)) * least_share).select("pattern", "n")


def pattern_places(source: DataFrame, seeds: DataFrame, support: int, least_share: float = 0.4) -> tuple[DataFrame, DataFrame]:
    """The patterns that can become trusted, and the texts (doc_id, version) that hold one before a word.

    ``support`` different seeds must follow a pattern, and seeds must make up ``least_share`` of all that follows it: with
    less, the scores do not reach a trusted level. Texts are only split and hashed for this.

    The larger a corpus, the more common word pairs have a few seeds behind them by chance. Places in some of the
    texts are enough to rule most of them out, as more places only lower the share; the others are counted in all texts.
    """
    patterns = seeds.groupBy("pattern").agg(F.count_distinct("token").alias("seeds"), F.sum("n").alias("n")) \
        .where(F.col("seeds") >= support).select("pattern", "n")
    # Written as a table, its size is known, and Spark sends it to all tasks if it is small.
    patterns = materialize(patterns, "seeded-patterns")
    some = source.where(F.pmod(F.xxhash64("doc_id", "version"), F.lit(FIRST_LOOK)) == 0)
    patterns = materialize(seed_dominated(patterns, pattern_counts(some, patterns), least_share), "uncommon-patterns")
    places = materialize(pattern_counts(source, patterns), "places")
    likely = materialize(seed_dominated(patterns, places, least_share).select("pattern"), "patterns")
    return likely, materialize(places.join(likely, "pattern", "left_semi").select("doc_id", "version").distinct(), "texts-with-patterns")


def words_after(source: DataFrame, patterns: DataFrame, found: DataFrame) -> DataFrame:
    """(doc_id, version, start, end, pattern, value) of the words that follow one of ``patterns`` in the texts ``found``.

    Punctuation around a word is no part of it.
    """
    def place(pieces: Column) -> Column:
        starts = running_totals(F.transform(pieces, lambda x: F.char_length(x)))
        return F.transform(F.arrays_zip(pieces.alias("piece"), starts.alias("at")), lambda x, i: F.struct(
            x["piece"].alias("piece"), x["at"].alias("at"), F.concat(F.coalesce(F.get(pieces, i - 2), F.lit("")), F.get(pieces, i - 1)).alias("before")))

    words = source.join(found, ["doc_id", "version"], "left_semi").select("doc_id", "version", F.explode(
        _let(F.regexp_extract_all("text", F.lit(WORD), 0), place)).alias("word")).select(
            "doc_id", "version", "word.*", words_of(F.col("word.before")).alias("last")) \
        .where(F.size("last") > 1).withColumn("pattern", pattern_of(F.element_at("last", -2), F.element_at("last", -1))) \
        .join(patterns, "pattern", "left_semi")
    core = F.regexp_replace("piece", r"\A[^\p{L}\p{N}+]++", "")
    return words.select("doc_id", "version", (F.col("at") + F.char_length("piece") - F.char_length(core)).alias("start"), "pattern",
                        F.regexp_replace(core, r"(?<=[\p{L}\p{N}])[^\p{L}\p{N}]++\z", "").alias("value")) \
        .where(F.col("value") != "").withColumn("end", F.col("start") + F.char_length("value"))


def trusted_links(links: DataFrame, rounds: int = 3, confidence: float = 0.8, support: int = 3) -> DataFrame:
    """(pattern, token, kind) of the words that mostly stand where personal data stands.

    ``links`` has a row (pattern, token, kind, n) for each pair that occurs, ``n`` times; kind is null for tokens of no
    known form. A pattern needs ``support`` different seeds and a mean token score of at least ``confidence``, and
    so does the token need that score from the patterns before it.
    """
    scores = links.groupBy("token").agg(F.max(F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0)).alias("score"))
    for _ in range(rounds):
        patterns = links.join(scores, "token").groupBy("pattern").agg(
            F.avg("score").alias("trust"), F.count("kind").alias("seeds"), F.mode("kind", True).alias("kind")).checkpoint()
        # Seen more often after other patterns, a token is worth less.
        scores = links.join(patterns.select("pattern", "trust"), "pattern").groupBy("token").agg(
            F.when(F.max("kind").isNotNull(), 1.0).otherwise(F.sum(F.col("trust") * F.col("n")) / F.sum("n")).alias("score"))
    trusted = patterns.where((F.col("trust") >= confidence) & (F.col("seeds") >= support)).select("pattern", "kind")
    return links.where(F.col("kind").isNull()).drop("kind").join(trusted, "pattern") \
        .join(scores.where(F.col("score") >= confidence), "token", "left_semi").select("pattern", "token", "kind")


def find_personal_data(documents: DataFrame, rounds: int = 3, confidence: float = 0.8,
                       support: int = 3) -> DataFrame:
    """Per document: doc_id, n_email, n_ip, n_card, n_phone, base and spans.

    ``base`` lists the data of fixed form as kind:start:end, and the counts are theirs;
    ``spans`` also has what trusted patterns add, under the kind of their seeds and never
    overlapping the base. Positions are code points, ends exclusive. Whole texts
    are searched; a null or empty text holds nothing. Repeated rows get equal results, other
    columns are ignored, an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))
    base = source.select("doc_id", "version", *[_base_spans(F.col("text"), k).alias(kind) for k, kind in enumerate(KINDS)]).checkpoint()

    seeds = patterned_seeds(base).checkpoint()
    patterns, found = pattern_places(source, seeds, support)
    known = F.concat(*KINDS)
    words = words_after(source, patterns, found).join(base.select("doc_id", "version", known.alias("known")).distinct(), ["doc_id", "version"]) \
        .where(~F.exists("known", lambda b: (F.col("start") < b["end"]) & (b["start"] < F.col("end")))) \
        .select("doc_id", "version", "start", "end", "pattern", F.xxhash64("value").alias("token"), F.col("value").rlike(PLAIN_WORD).alias("plain")).checkpoint()
    links = seeds.join(patterns, "pattern", "left_semi").unionByName(
        words.groupBy("pattern", "token").agg(F.count("*").alias("n")).withColumn("kind", F.lit(None).cast("int"))).checkpoint()
    added = words.where(~F.col("plain")).join(trusted_links(links, rounds, confidence, support), ["pattern", "token"]) \
        .groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "kind", "end")).alias("added"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    places = F.transform(known, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return base.join(added, [base.doc_id.eqNullSafe(added.doc_id), base.version == added.version], "left").select(
        base.doc_id, *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        _listed(places).alias("base"), _listed(F.concat(places, F.coalesce("added", none))).alias("spans"))
