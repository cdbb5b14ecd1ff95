"""Small made-up documents with the odd cases that every operator must take."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string"


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(spark, texts):
    """Documents with columns whose names clash with those of results."""
    return spark.createDataFrame(
        [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, None, "x", "y")
         for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "one", "...", "same words here", "same words here", "é" * 300, "a b " * 5000]
