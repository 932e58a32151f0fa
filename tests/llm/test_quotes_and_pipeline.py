"""Quotation linking on hand-written threads, and the corpus pipeline from end to end."""

from __future__ import annotations

import os
from hemoflow.llm import quotes

COLUMNS = "scope bigint, place bigint, role string, text string, line int, root string"


def linked(spark, rows: list[tuple]) -> dict[tuple, tuple]:
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], COLUMNS)
    return {(r.scope, r.place): (r.root, r.parent, r.position, r.text) for r in quotes.link_quotes(table).collect()}


def test_replies_are_linked_through_their_quotes(spark):
    """A made-up mailing list with two threads that interleave."""
    found = linked(spark, [
        (1, 1, "ann", "Which day suits you?"),
        (1, 2, "bob", "The bus is late."),
        (1, 3, "cy", "Friday.\n> which  day suits YOU"),
        (1, 4, "ann", "On Monday cy wrote:\n> Friday.\n> > Which day suits you?\n\nGood."),
        (1, 5, "dee", "> The bus is late.\nAgain?"),
        (1, 6, "eve", "> nobody wrote this\nHello"),
        (2, 1, "ann", "> Friday.\nanother list"),
        (2, 2, None, None),
    ])
    assert found == {
        (1, 1): (1, None, 1, "Which day suits you?"),
        (1, 2): (2, None, 1, "The bus is late."),
        (1, 3): (1, 1, 2, "Friday."),
        (1, 4): (1, 3, 3, "Good."),
        (1, 5): (2, 2, 2, "Again?"),
        (1, 6): (6, None, 1, "> nobody wrote this\nHello"),
        (2, 1): (1, None, 1, "> Friday.\nanother list"),
        (2, 2): (2, None, 1, ""),
    }


def test_long_threads_and_odd_rows(spark):
    thread = [(1, i, "r", f"line {i}\n> line {i - 1}" if i else "line 0") for i in range(40)]
    found = linked(spark, [*thread, (None, 1, "r", "a"), (1, None, "r", "a")])
    assert found.pop((None, 1)) == (1, None, 1, "a") and found.pop((1, None)) == (None, None, 1, "a")
    assert len(found) == 40 and {root for root, *_ in found.values()} == {0}
    assert [found[1, i][2] for i in range(40)] == list(range(1, 41))
    assert linked(spark, []) == {}


def test_only_linked_quotes_and_their_announcements_go(spark):
    """Made-up messages with lines that look like quotes, many marks and long blanks."""
    shell = "Run this:\n> select 1\nOn Monday Bob wrote:\nthe end"
    marks, blank = ">" * 100_000, " " * 1_000_000
    found = linked(spark, [
        (1, 1, "ann", "first\nsecond"), (1, 2, "bob", shell),
        (1, 3, "cy", "On Monday Ann wrote:\n\n> first\n>\n> > never written\n> second\n\nOn Tuesday Ann wrote:\n mine"),
        (1, 4, "dee", f"{marks} first\nyes"), (1, 5, "eve", f"a{blank}b{blank}"), (1, 6, "fay", marks), (1, 7, "gil", blank)])
    assert found[1, 2] == (2, None, 1, shell)
    assert found[1, 3] == (1, 1, 2, "> > never written\n\nOn Tuesday Ann wrote:\n mine")
    assert found[1, 4][1] == 1 and found[1, 4][3] == "yes"
    assert found[1, 5][3] == f"a{blank}b" and found[1, 6][3] == marks and found[1, 7][3] == ""


def test_messages_of_one_place_stay_whole_and_apart(spark):
    """A made-up list where two people write at once and some rows are repeated or lack their place."""
    rows = [
        (1, 1, "ann", "Hello all.\nLunch on Friday?"),
        (1, 1, "ann", "Hello all.\nLunch on Friday?"),
        (1, 1, "bob", "Hello all.\nThe bus is late."),
        (1, 2, "cy", "> Hello all.\n> Lunch on Friday?\nYes."),
        (1, 2, "dee", "> Hello all.\n> The bus is late.\nAgain?"),
        (1, 2, "dee", "> Hello all.\n> The bus is late.\nAgain?"),
        (1, None, "eve", "> Hello all.\nHi."),
        (1, None, "eve", "Bye."),
        (None, 3, None, "Hi."),
    ]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], COLUMNS)
    out = quotes.link_quotes(table).collect()
    assert sorted(((r.scope, r.place, r.role, r.parent, r.position, r.quoted_lines, r.text) for r in out), key=str) == sorted([
        (1, 1, "ann", None, 1, 0, "Hello all.\nLunch on Friday?"),
        (1, 1, "bob", None, 1, 0, "Hello all.\nThe bus is late."),
        (1, 2, "cy", 1, 2, 2, "Yes."),
        (1, 2, "dee", 1, 2, 2, "Again?"),
        (1, None, "eve", None, 1, 0, "> Hello all.\nHi."),
        (1, None, "eve", None, 1, 0, "Bye."),
        (None, 3, None, None, 1, 0, "Hi."),
    ], key=str)
    of = {r.role: r for r in out}
    assert of["cy"].root_key == of["cy"].parent_key == of["ann"].key
    assert of["dee"].root_key == of["dee"].parent_key == of["bob"].key
    assert len({(r.scope, r.root, r.root_key) for r in out}) == 5
