"""Small documents with odd rows, made up for the tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, `range` int, key string, words string"
PROSE = [
    "The quick brown fox jumps over the lazy dog while seven wizards boxed up five dozen liquor jugs.",
    "A committee of nine met on the green hill to settle how water should be shared between the farms.",
    "Nobody expected the old bridge to carry trains again, yet the first one crossed it in the spring.",
]


def rows() -> list[tuple]:
    """Nulls in every column, empty and blank texts, ties, copies, a very long text and one long word."""
    texts = [
        None, "", " \n\t ", "one", *PROSE, PROSE[0], PROSE[0].upper(), "\n".join(PROSE * 3), " ".join(PROSE) * 300, "x" * 50_000,
        "çà ▁ € 𝄞 \x0b\x0c\r\n end", "1" * 5_000, "@" * 500, ("a." * 400) + "@", "+ +1 +12345678", "the the the the the",
    ]
    out = [(i, t, "en" if i % 3 else None, f"host{i % 2}.de" if i % 4 else None, None, "s", i, "k", "w") for i, t in enumerate(texts)]
    return [*out, (None, PROSE[1], None, None, 1, None, None, None, None), out[5]]


def frame(spark, some=None):
    return spark.createDataFrame(rows() if some is None else some, SCHEMA)


def texts(spark, *some):
    return spark.createDataFrame(list(enumerate(some)), "doc_id long, text string")
