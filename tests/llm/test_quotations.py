from sparkids.llm.quotations import link_quotations

# Made-up mail exchange.
_MAIL = [
    (1, 0, "Shall we meet on Monday? I can bring\nthe plans.\n\nThe room is free."),
    (1, 1, "> Shall we meet on Monday?\nYes.\n> The room  is FREE.\nGood."),
    (1, 2, "> > Shall we meet on Monday?\n> Yes.\nSee you then."),
    (1, 3, ">> Shall we meet on Monday?\n>> I can bring the plans.\nPlease do."),
    (1, 4, "> I can bring the\n> plans.\n\nI'd like a copy."),
    (1, 5, "> See you then.\n> > Yes.\nFine. a > b"),
    (1, 6, "> nobody said this\nHello"),
    (2, 1, "> Yes.\nAnother conversation."),
    (1, 7, None),
    (1, None, "> Yes.\nNo turn."),
    (None, 3, "> Yes.\nNo conversation."),
    (1, 1, "> Shall we meet on Monday?\nYes.\n> The room  is FREE.\nGood."),
]


def test_links_threads_and_text_without_quotes(spark):
    mail = spark.createDataFrame([(*m, "x") for m in _MAIL], "conv_id long, turn long, text string, level string")
    rows = link_quotations(mail).collect()
    assert len(rows) == len(_MAIL) and {r.level for r in rows} == {"x"}
    got = {(r.conv_id, r.turn): (r.text, r.quote_levels, r.reply_to, r.thread, r.depth) for r in rows}
    assert got == {
        (1, 0): (_MAIL[0][2], 0, None, 0, 0),
        (1, 1): ("Yes.\nGood.", 1, 0, 0, 1),
        (1, 2): ("See you then.", 2, 1, 0, 2),
        (1, 3): ("Please do.", 2, 0, 0, 1),
        (1, 4): ("I'd like a copy.", 1, 0, 0, 1),
        (1, 5): ("Fine. a > b", 2, 2, 0, 3),
        (1, 6): ("Hello", 1, None, 6, 0),
        (2, 1): ("Another conversation.", 1, None, 1, 0),
        (1, 7): (None, 0, None, 7, 0),
        (1, None): ("No turn.", 1, None, None, 0),
        (None, 3): ("No conversation.", 1, None, None, 0),
    }


def test_long_chain_and_empty_table(spark):
    chain = [(1, i, f"> text number {i - 1}\ntext number {i}") for i in range(50)]
    mail = spark.createDataFrame(chain, "conv_id long, turn long, text string")
    assert sorted((r.turn, r.thread, r.depth) for r in link_quotations(mail).collect()) == [(i, 0, i) for i in range(50)]
    assert link_quotations(mail.where("false")).collect() == []
