"""A small made-up corpus with copies, near copies, common passages and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_rows(seed: int = 1, docs: int = 40) -> list[tuple]:
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdeéßñ") for _ in range(draw.randint(1, 7))) for _ in range(400)]

    def text(n: int) -> str:
        return "".join(w + draw.choice([" ", " ", " ", "\n", "  ", ", "]) for w in draw.choices(words, k=n)).strip()

    passage = text(60)
    texts: list[str | None] = [text(draw.randint(20, 200)) for _ in range(docs)]
    texts += [f"{text(30)} {passage} {text(30)}" for _ in range(6)]  # a common passage
    texts += [texts[0], texts[0], texts[1].replace(" ", "  ", 1)]  # copies
    for _ in range(4):  # near copies
        changed = texts[2].split(" ")
        changed[draw.randrange(len(changed))] = "changed"
        texts.append(" ".join(changed))
    texts += [None, "", " \n\t", "one", "one two three", "One two three", "word " * 300]
    rows = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, "a text without an id", None, None, None), (5, text(50), None, None, None)]


def documents(spark, rows=None):
    return spark.createDataFrame(made_up_rows() if rows is None else rows, SCHEMA)
