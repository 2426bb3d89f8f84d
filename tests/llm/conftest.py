"""Small corpora with odd rows: nulls, empty and very long texts, ties and repeated passages."""

from __future__ import annotations

import os
import random

import pytest

ROWS = "doc_id long, text string, lang string, source string, n_chars long, key string, bucket string, copies string"


def made_up_texts(count: int = 60, seed: int = 3) -> list[str | None]:
    """Made-up texts of random words, some of which share passages, lines or nearly everything."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdeéßñ漢😀", k=pick.randint(1, 7))) for _ in range(150)]
    words = lambda n: " ".join(pick.choices(vocabulary, k=n))
    passage, line = words(40), words(8)
    texts: list[str | None] = [None, "", " \n\t ", "one", "one two", "One  TWO", "don't stop... a,b; c!", "<|endoftext|> [CLS]\u00a0x\u3000y", words(6000)]
    while len(texts) < count:
        text = "\n".join(words(pick.randint(1, 60)) for _ in range(pick.randint(1, 4)))
        kind = len(texts) % 6
        if kind == 0:
            text += " " + passage + " " + words(5)
        elif kind == 1:
            text = f"{line}\n{text}\n{line.upper()}"
        elif kind == 2:
            text = texts[-3] or text
        elif kind == 3:
            text = (texts[8] or "") + " " + words(pick.randint(1, 400))
        elif kind == 4:
            text = text + " " + text
        texts.append(text)
    return texts


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts under ids out of order, with columns whose names operators may use themselves."""
    rows = [(7 * i - 50, t, None if i % 5 == 0 else "en", [None, "a", "b", "c"][i % 4], len(t or ""), "k", None, "x") for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, ROWS).repartition(5).cache()


@pytest.fixture(scope="session")
def by_id(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.orderBy("doc_id").collect()}


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], ROWS)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
