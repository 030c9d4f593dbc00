"""Small document tables made up for the tests, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n_words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one word, controls, non-ASCII, repeats and a very long text."""
    return [None, "", " \n\t ", "word", "a\x0bb\x0cc\r\nd", " x 　y É ß 日本語 \x00 \x1c z", "same line\n" * 9,
            "a b c d e f g h " * 6, prose(1, 30), prose(1, 30), prose(2, 30_000), "UPPER lower #*$%&|<> 😀 é"]


def documents(spark, texts: list[str | None]):
    return spark.createDataFrame(
        [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None) for i, t in enumerate(texts)],
        SCHEMA)


def saved(spark, folder, texts: list[str | None]) -> str:
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    return str(folder)
