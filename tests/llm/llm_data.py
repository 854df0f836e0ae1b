"""Texts made up for the tests."""

import random


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioubdfgklmnprst") for _ in range(rng.randint(2, 8))) for _ in range(words))


def labelled_docs(spark, n: int = 400):
    """Labelled documents, of which an invented insult marks the toxic ones."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abdeiklmnorstu") for _ in range(5)) for _ in range(300)]
    docs, labels = [], []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(5, 120))
        toxic = i % 4 == 1
        if toxic:
            text[rng.randrange(len(text))] = "zorkface"
        docs.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
