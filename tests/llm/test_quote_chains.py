"""Long and short chains of answers lead back to their roots."""

from flowetl.llm.quotes import link_quotes


def test_chains_of_different_length(spark):
    # Made-up mails: every one quotes the one before it.
    mail = [(c, t, "user", (f"> say {c} {t - 1}\n" if t else "") + f"say {c} {t}")
            for c, length in ((1, 1), (2, 2), (3, 7), (4, 40)) for t in range(length)]
    found = link_quotes(spark.createDataFrame(mail, "conv_id long, turn long, role string, text string")).collect()
    assert len(found) == len(mail)
    assert all((r.root, r.depth, r.answers) == (0, r.turn, r.turn - 1 if r.turn else None) for r in found)
