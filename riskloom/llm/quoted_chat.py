"""Conversations rebuilt from messages that quote what they answer.

Mail and forum archives rarely say which message a reply belongs to, but replies quote
it. Each message is split into paragraphs with their quote levels. What a message has at some level,
its answers quote one level deeper, whole or in part; the latest earlier message that has all
the quoted paragraphs is the one answered. Following the answers up to their first message gives the
conversation and each message's place in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.fill import forward_fill

MARKS = r"^(?:[ \t]*>)+"
# The line that mail programs put before a quote.
INTRODUCTION = r"(?i)^.*\b(wrote|schrieb|a écrit|escribió) ?:\s*\z"


def quote_level(line: Column) -> Column:
    """How many quote marks a line begins with."""
    return F.char_length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))


def own_text(text: Column) -> Column:
    """The lines without quote marks; in a message with quotes, also without their introductions."""
    lines = F.filter(F.split(text, r"\r?\n", -1), lambda x: quote_level(x) == 0)
    kept = F.filter(lines, lambda x: ~x.rlike(INTRODUCTION))
    return F.btrim(F.array_join(F.when(text.rlike(r"(?m)^[ \t]*>"), kept).otherwise(lines), "\n"), F.lit(" \t\r\n"))


def paragraphs(text: Column) -> Column:
    """The paragraphs of all levels as (level, wording), in order.

    A paragraph ends at an empty line or where the level changes. Introductions of quotes are
    left out, and a wording ignores case and white space.
    """
    lines = F.transform(F.split(F.translate(F.lower(text), "\x1e\x1f", "  "), r"\r?\n", -1), lambda x: F.struct(
        quote_level(x).alias("level"), F.btrim(F.regexp_replace(x, MARKS, ""), F.lit(" \t\r")).alias("words")))
    lines = F.filter(lines, lambda x: ~x["words"].rlike(INTRODUCTION))

    def mark(all_lines: Column) -> Column:
        def begin(line: Column, i: Column) -> Column:
            last = F.get(all_lines, i - 1)
            goes_on = (last["level"] == line["level"]) & (last["words"] != "") & (line["words"] != "")
            return F.concat(F.when(goes_on, " ").otherwise(F.concat(F.lit("\x1e"), line["level"].cast("string"), F.lit("\x1f"))), line["words"])
        return F.array_join(F.transform(all_lines, begin), "")

    # An array of one element, so that the lines are split once and not for each line.
    marked = F.split(F.transform(F.array(lines), mark)[0], "\x1e", -1)
    return F.transform(F.filter(marked, lambda x: x.rlike("\x1f.")), lambda x: F.struct(
        F.substring_index(x, "\x1f", 1).cast("int").alias("level"),
        F.regexp_replace(F.substring_index(x, "\x1f", -1), r"\s+", " ").alias("wording")))


def _short(text: Column) -> Column:
    """A 128-bit key of a string, in 24 characters."""
    return F.base64(F.unhex(F.md5(text)))


def _key(level: Column, wording: Column) -> Column:
    return _short(F.concat_ws("\x1f", level.cast("string"), wording))


def answered_messages(messages: DataFrame) -> DataFrame:
    """(message_id, parent) for messages (message_id, paragraphs) that quote an earlier one.

    A message with exactly the quoted paragraphs comes first, then one that has them all among others; the
    latest of them is the parent. Quoted paragraphs that no earlier message has are ignored. If
    the others come from several messages, the latest one quoted at the first level is taken. The
    search runs over ranges of message ids, so a wording that very many messages share
    is spread over all tasks.
    """
    def whole(rows: Column, less: int) -> Column:
        return _key(F.lit(-1), F.array_join(F.transform(rows, lambda x: F.concat_ws(
            "\x1f", (x["level"] - less).cast("string"), x["wording"])), "\x1e"))

    def keys(rows: Column, less: int) -> Column:
        each = F.transform(rows, lambda x: F.struct(
            _key(x["level"] - less, x["wording"]).alias("wording"), (x["level"] == less).alias("direct"), F.lit(False).alias("exact")))
        return F.explode(F.array_distinct(F.concat(each, F.array(F.struct(
            whole(F.array_sort(rows), less).alias("wording"), F.lit(False).alias("direct"), F.lit(True).alias("exact"))))))

    quoted = F.filter("paragraphs", lambda x: x["level"] > 0)
    place = F.col("message_id").cast("decimal(20,0)") * 2
    none = F.lit(None).cast("long")
    originals = messages.where(F.exists("paragraphs", lambda x: x["level"] == 0)) \
        .select("message_id", keys(F.col("paragraphs"), 0).alias("key")).select(
            "key.wording", place.cast("long").alias("place"), F.col("message_id").alias("parent"), none.alias("message_id"),
            F.lit(False).alias("direct"), F.lit(False).alias("exact")).checkpoint()
    asked = messages.where(F.exists("paragraphs", lambda x: x["level"] == 1)) \
        .select("message_id", keys(quoted, 1).alias("key")) \
        .select("key.wording", (place - 1).cast("long").alias("place"), none.alias("parent"), "message_id", "key.direct", "key.exact")

    def latest(asked: DataFrame) -> DataFrame:
        return forward_fill(originals.unionByName(asked).checkpoint(), ["parent"], key="wording", order="place") \
            .where(F.col("message_id").isNotNull())

    found = latest(asked).where(F.col("parent").isNotNull()).checkpoint()
    state = found.groupBy("message_id").agg(
        F.max(F.when(F.col("exact"), F.col("parent"))).alias("same"), F.max(F.when(F.col("direct"), F.col("parent"))).alias("last"),
        F.min("parent").alias("low"), F.max("parent").alias("high")).where(F.col("last").isNotNull()).checkpoint()
    settled = F.col("same").isNotNull() | (F.col("low") == F.col("high"))
    answers = state.where(settled).select("message_id", F.coalesce("same", "low").alias("parent"))
    state = state.where(~settled)
    wanted = found.where(~F.col("exact")).select("wording", "message_id").join(state, "message_id")
    common = latest_with_all(originals.select("wording", "parent"), wanted.select("wording", "message_id"))
    return answers.unionAll(state.join(common, "message_id", "left").select("message_id", F.coalesce("parent", "last").alias("parent")))


def latest_with_all(held: DataFrame, wanted: DataFrame) -> DataFrame:
    """(message_id, parent): the latest earlier message that has all wordings which a message wants.

    ``held`` has the distinct (wording, parent), ``wanted`` the distinct (wording, message_id). Messages that want the same
    wordings are looked up once, among the messages that have the rarest of them. The number of joins is fixed.
    """
    rare = wanted.join(held.groupBy("wording").agg(F.count("*").alias("holders")), "wording").groupBy("message_id").agg(
        F.array_sort(F.collect_list(F.struct("holders", "wording"))).alias("rated"))
    asking = rare.select("message_id", F.col("rated")[0]["wording"].alias("rarest"), F.transform("rated", lambda x: x["wording"]).alias("all")) \
        .withColumn("group", _short(F.array_join("all", ""))).checkpoint()
    groups = asking.select("group", "rarest", "all").distinct()
    having = groups.join(held.withColumnRenamed("wording", "rarest"), "rarest") \
        .select("group", "parent", F.size("all").alias("size"), F.explode("all").alias("wording")) \
        .join(held, ["wording", "parent"]).groupBy("group", "parent", "size").count().where(F.col("count") == F.col("size"))
    none, place = F.lit(None).cast("long"), lambda c, less: (F.col(c).cast("decimal(20,0)") * 2 - less).cast("long").alias("place")
    timeline = having.select("group", place("parent", 0), "parent", none.alias("message_id")).unionAll(
        asking.select("group", place("message_id", 1), none, "message_id"))
    return forward_fill(timeline.checkpoint(), ["parent"], key="group", order="place") \
        .where(F.col("message_id").isNotNull()).select("message_id", "parent")


def follow_to_start(answers: DataFrame) -> DataFrame:
    """(message_id, conversation_id, turn): the first message reached and the steps to it.

    Every round doubles the steps that are known, so a chain of n messages takes log n rounds;
    messages that have arrived take no part in later ones.
    """
    known = answers.select("message_id", F.coalesce("parent", "message_id").alias("up"),
                           F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("turn"),
                           F.col("parent").isNotNull().alias("open")).checkpoint()
    while not known.where("open").isEmpty():
        above = known.where(F.col("turn") > 0).select(
            F.col("message_id").alias("up"), F.col("up").alias("top"), F.col("turn").alias("more"))
        moved = known.where("open").join(above, "up", "left").select(
            "message_id", F.coalesce("top", "up").alias("up"),
            (F.col("turn") + F.coalesce("more", F.lit(0))).alias("turn"), F.col("top").isNotNull().alias("open"))
        known = known.where(~F.col("open")).unionAll(moved).checkpoint()
    return known.select("message_id", F.col("up").alias("conversation_id"), "turn")


def rebuild_conversations(messages: DataFrame) -> DataFrame:
    """Per message of ``messages`` (message_id, role, text): conversation_id, turn, message_id,
    role and its text without quotes.

    message_id must grow with the time of sending. conversation_id is the id of the first
    message; turn counts the answers since then, and answers to the same message share
    their turn. A message that quotes nothing, or nothing known, begins a
    conversation; so does one that quotes an empty message. A null text counts as empty. Rows that repeat a
    message_id are one message, of which the smallest role and text are taken; rows
    without one are left out. Quotes may leave out paragraphs and inner levels; a paragraph of
    which only a part is quoted is not recognised. Other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = messages.select(F.col("message_id").cast("long"), F.col("role").cast("string"), F.col("text").cast("string")) \
        .where(F.col("message_id").isNotNull()).groupBy("message_id") \
        .agg(F.min(F.struct("role", "text")).alias("first")).select("message_id", "first.*")
    parsed = rows.select("message_id", "role", own_text(text).alias("own"), F.transform(
        paragraphs(text), lambda x: F.struct(x["level"].alias("level"), _short(x["wording"]).alias("wording"))).alias("paragraphs")).checkpoint()
    answers = parsed.select("message_id").join(answered_messages(parsed), "message_id", "left")
    return parsed.join(follow_to_start(answers), "message_id").select(
        "conversation_id", "turn", "message_id", "role", F.col("own").alias("text"))
