"""Conversations from quotations; all messages are made up for the tests."""

from __future__ import annotations

from runlens.llm.threads import link_quotations, split_quotes


def test_quote_levels():
    own, passages = split_quotes("Ann wrote:\n> > Hi\n> Hello!\n\nFine.\n> And you?\nMe too.")
    assert own == "Fine.\nMe too." and passages == [(2, "> Hi".removeprefix("> ")), (1, "Hello!"), (1, "And you?")]


def test_replies_follow_what_they_quote(spark):
    messages = [
        (1, 10, "user", "Hello there"), (2, 20, "user", "Hello there"), (3, 30, "assistant", "> hello  there\nHi!"),
        (4, 40, "user", "> > Hello there\n> Hi!\nThanks"), (5, 50, "user", "> nobody said this\nOdd"),
        (6, 60, None, None), (4, 40, "user", "> > Hello there\n> Hi!\nThanks"), (None, 5, "user", "lost"),
        (7, 15, "assistant", "> Hello there\nEarlier reply"),
    ]
    found = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in link_quotations(
        spark.createDataFrame(messages, "message_id long, sent long, role string, text string")).collect()}
    assert found == {
        1: (1, 0, None, "Hello there"), 2: (2, 0, None, "Hello there"), 3: (2, 1, 2, "Hi!"), 4: (2, 2, 3, "Thanks"),
        5: (5, 0, None, "Odd"), 6: (6, 0, None, ""), 7: (1, 1, 1, "Earlier reply")}


def test_repeated_quotations_and_missing_messages(spark):
    messages = [(1, 10, "user", "Shall we go?"), (2, 20, "assistant", "> Shall we go?\nYes"), (3, 30, "user", "> Yes\nYes"),
                (4, 40, "user", "> > Shall we go?\n> this message is lost\nWhen?"), (5, 50, "user", "> > lost\n> lost too\nHm")]
    found = {r.message_id: (r.conversation_id, r.depth, r.parent_id) for r in link_quotations(
        spark.createDataFrame(messages, "message_id long, sent long, role string, text string")).collect()}
    assert found == {1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 1, 1), 5: (5, 0, None)}


def test_no_messages(spark):
    assert link_quotations(spark.createDataFrame(
        [], "message_id long, sent long, role string, text string")).count() == 0
