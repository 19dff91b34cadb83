import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Small documents made up for the tests: nulls, blanks, ties, repeated rows, a long text, clashing extra columns."""
    words = [f"word{i}" for i in range(60)]
    long_text = " ".join(f"w{i * 7919 % 30011}" for i in range(40_000))
    texts = [
        None, "", "   \n\t ", "one", "one", "one two three", " ".join(words), "  ".join(words).upper(),
        " ".join(words[:30] + ["changed"] + words[31:]), " ".join(words[:10]) * 12, "ça où | # *\nça où | # *\n\nça où | # *",
        "it's 42 naïve cafés — don't   stop\r\n 'tis !?", long_text, long_text + " end", "\x00   𝔘𝔫𝔦 🙂🙂",
    ]
    rows = [(i, t, "en", "src", 1, 2, 3) for i, t in enumerate(texts)]
    rows += [rows[6], (None, "no key", None, None, 1, 2, 3), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int, id int, path int")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
