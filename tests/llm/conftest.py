import os
import random

import pytest

SCHEMA = "doc_id long, text string, text_hash string, owner string, row string, score string, node string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts(seed=5):
    """Invented texts with shared passages, near copies, odd characters and odd sizes."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 7))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    shared = prose(40)
    base = prose(90)
    texts = [None, "", " \n\t", "one", "Two words", "é " * 30, "x" * 450, "a  b\n\n c ", "日本語 ▁ text\x00 end"]
    texts += [prose(rng.randint(1, 120)) + "\n" + rng.choice(["A common line here", "short", shared]) for _ in range(30)]
    for _ in range(12):
        near = base.split(" ")
        for _ in range(rng.randint(0, 6)):
            near[rng.randrange(len(near))] = rng.choice(words)
        texts.append(" ".join(near))
    return texts + [base, base, shared, prose(4000)]


@pytest.fixture(scope="session")
def rows():
    """(doc_id, text) with a repeated row, a null id, and ids in no order."""
    texts = made_up_texts()
    out = [((i * 7) % 101, t) for i, t in enumerate(texts)]
    return out + [out[12], (None, "A null id's own text, long enough to count as a line")]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows as documents, with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "x", "x", "x", "x") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
