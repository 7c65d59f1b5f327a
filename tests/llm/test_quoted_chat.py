import random

from riskloom.llm.quoted_chat import answered_messages, rebuild_conversations

SCHEMA = "message_id long, role string, text string, turn string"


def rebuilt(spark, rows):
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    return {r.message_id: (r.conversation_id, r.turn, r.text) for r in rebuild_conversations(df).collect()}


def test_replies_join_the_messages_they_quote(spark):
    # Made-up mails. 3 and 4 both answer 2; 6 answers the later of two equal openings.
    got = rebuilt(spark, [
        (1, "user", "How do I\nsort?"), (2, "assistant", "Use sort.\n\nAda wrote:\n> How do I\n> sort?"),
        (3, "user", "> use  SORT.\n> > How do I\n> > sort?\nThanks!"), (4, "user", "Which one?\n> Use sort.\n>> How do I\n>> sort?"),
        (5, "user", "How do I\nsort?"), (6, "assistant", "> How do I\n> sort?\nAgain: sort."),
        (7, "user", "> Never sent\nHello?"), (8, "user", None), (9, "user", ""), (10, None, "> \nwell"), (8, "zed", "dropped")])
    assert got[1][:2] == (1, 0) and got[2] == (1, 1, "Use sort.")
    assert got[3] == (1, 2, "Thanks!") and got[4] == (1, 2, "Which one?")
    assert got[6] == (5, 1, "Again: sort.") and got[7] == (7, 0, "Hello?")
    assert [got[i][:2] for i in (8, 9, 10)] == [(8, 0), (9, 0), (10, 0)]


def test_introductions_trimmed_quotes_and_deep_levels(spark):
    # Made-up mails. 12 and 22 have the same text in different threads.
    got = rebuilt(spark, [
        (1, "user", "How do I sort?\n\nMy list is long."),
        (2, "assistant", "Use sort.\n\nIt is stable.\n\nAda <ada@example.org> wrote:\n> How do I sort?\n>\n> My list is long."),
        (3, "user", "Thanks!\nBob wrote:\n> Use sort.\n>\n> It is stable.\n>\n> Ada <ada@example.org> wrote:\n> > How do I sort?\n> >\n> > My list is long."),
        (4, "user", "Stable?\n> It is stable."),
        (5, "assistant", "Welcome.\n> Thanks!\n> Bob wrote:\n> > Use sort.\n> >\n> > Ada wrote:\n> > > My list is long."),
        (11, "user", "Cats?\n\nOr dogs?"), (12, "assistant", "Yes.\n> Cats?\n>\n> Or dogs?"),
        (21, "user", "Tea?"), (22, "assistant", "Yes.\n> Tea?"), (23, "user", "Cats?"), (24, "assistant", "No.\n> Cats?"),
        (30, "user", "Good.\n> Yes.\n> > Cats?"), (31, "user", "Both.\n> Tea?\n\n> No.")])
    assert got[2] == (1, 1, "Use sort.\n\nIt is stable.") and got[3] == (1, 2, "Thanks!")
    assert got[4][:2] == (1, 2) and got[5][:2] == (1, 3)
    assert got[30][:2] == (11, 2) and got[31][:2] == (23, 2)


def test_long_chain_and_shared_opening(spark):
    chain = [(0, "user", "m0"), (1, "user", "m1\n> m0")] + [(i, "user", f"m{i}\n> m{i - 1}\n> > m{i - 2}") for i in range(2, 70)]
    many = [x for k in range(100, 400, 2) for x in ((k, "user", "Hi"), (k + 1, "assistant", f"Yes {k}?\n> Hi"))]
    got = rebuilt(spark, chain + many)
    assert all(got[i][:2] == (0, i) for i in range(70))
    assert all(got[k + 1][:2] == (k, 1) for k in range(100, 400, 2))


def answered(messages):
    """The rule for finding the answered message, stated message by message."""
    out = {}
    for m, rows in messages.items():
        quoted = [(level - 1, words) for level, words in rows if level]
        earlier = {p: other for p, other in messages.items() if p < m and any(level == 0 for level, _ in other)}
        known = {q for q in quoted if any(q in other for other in earlier.values())}
        direct = [p for p, other in earlier.items() if any(q[0] == 0 and q in other for q in known)]
        if direct and any(level == 1 for level, _ in rows):
            same = [p for p, other in earlier.items() if sorted(other) == sorted(quoted)]
            out[m] = max(same or [p for p, other in earlier.items() if known <= set(other)] or direct)
    return out


def test_the_latest_message_with_all_quoted_paragraphs_is_answered(spark):
    """Made-up threads of few wordings; "hi" and "bye" are common but never in one message."""
    pick, messages = random.Random(4), {}
    for m in range(400):
        own = [(0, pick.choice(["hi", "bye"]))] * pick.randint(0, 1) + [(0, w) for w in pick.sample("abcdef", pick.randint(0, 3))]
        quoted = [(pick.choice([1, 1, 2]), w) for w in pick.sample([*"abcdefxy", "hi", "bye"], pick.randint(0, 4))]
        messages[m] = own + quoted
    messages |= {400 + m: [(1, "hi"), (1, "bye")] for m in range(5)}
    df = spark.createDataFrame([(m, [(level, w) for level, w in rows]) for m, rows in messages.items()],
                               "message_id long, paragraphs array<struct<level: int, wording: string>>")
    assert {m: p for m, p in answered_messages(df).collect()} == answered(messages)


def test_empty_table(spark):
    assert rebuilt(spark, []) == {}
