"""Small corpora made up for the tests, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, id string"


def words(seed: int, count: int) -> str:
    """Invented words, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(count))


def frame(spark, texts: dict):
    """Documents with columns whose names the operators also use themselves."""
    rows = [(i, t, "en", f"s{(i or 0) % 3}", len(t or ""), "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)
