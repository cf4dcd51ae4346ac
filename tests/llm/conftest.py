import random

import pytest

#: Columns beside the operators' own, with names that they use inside.
CLASHING = ["id", "size", "part", "key", "words", "label", "row", "draw", "rank", "copies", "copy", "kept", "n_words"]


def prose(rng: random.Random, n: int) -> str:
    """Made-up text of ``n`` words."""
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from ``(doc_id, text, source, lang)`` rows, with clashing extra columns."""

    def make(rows):
        full = [(*r, *[None] * (4 - len(r)), *["x"] * len(CLASHING)) for r in rows]
        schema = "doc_id long, text string, source string, lang string, " + ", ".join(f"`{c}` string" for c in CLASHING)
        return spark.createDataFrame(full, schema).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Texts that break careless code; invented for the tests."""
    rng = random.Random(3)
    return [None, "", " \n\t ", "one", "two words", prose(rng, 40), prose(rng, 9000), "x" * 50_000, "é ß 日本語。 ²³ Ⅷ",
            "same line here\n" * 30, "don't <|endoftext|> stop", "a  b\n\n\n c\r\n d  e　f"]
