"""Replies are linked when they quote only part of a message; all mails here are made up."""

from flowetl.llm.quotes import link_quotes


def answers(spark, *mails):
    rows = [(1, turn, "user", text) for turn, text in enumerate(mails)]
    found = link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    return [r.answers for r in found.orderBy("turn").collect()]


def test_partial_quotes(spark):
    assert answers(
        spark,
        "Hello,\n\nthe first paragraph has\ntwo lines.\n\nThe second asks when we meet.",
        "Hello,\n\nsomething else altogether.\nAnd more.",
        "> the first paragraph\n> has two lines.\nGood.",  # one paragraph, wrapped anew
        "> the first paragraph has\n> two lines.\nGood.\n> The second asks when we meet.\nAt noon.",  # answered in between
        "> And more.\nNo.",  # one line
        "> Hello,\n> this was said in no message here.\nWho wrote that?",
    ) == [None, None, 0, 0, 1, None]


def test_lines_that_announce_quotes(spark):
    rows = [(1, 0, "user", "As Darwin wrote:\nplain text"), (1, 1, "user", "Ann wrote:\n\n> plain text\nYes")]
    found = link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [r.text for r in found.orderBy("turn").collect()] == ["As Darwin wrote:\nplain text", "Yes"]
