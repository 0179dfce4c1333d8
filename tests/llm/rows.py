"""Small document tables with odd rows; all texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, rank int"


def words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(n)]


def texts() -> dict[int, str | None]:
    base, passage = words(1, 160), words(2, 70)
    near = [list(base) for _ in range(12)]
    for i, copy in enumerate(near):
        for at in range(i):  # more and more words differ
            copy[at * 13 % 160] = f"x{i}y{at}"
    out: dict[int, str | None] = {100 - i: " ".join(copy) for i, copy in enumerate(near)}
    out |= {10 + i: " ".join(words(50 + i, 40) + passage + words(70 + i, 30)) for i in range(4)}
    out |= {30: " ".join(base), 31: " ".join(base).upper(), 40: None, 41: "", 42: " \n\t", 43: "one two", 44: "one two"}
    out |= {50: "a " * 3000, 51: "it's 12 mm,  'll!\n\n <|endoftext|> déjà vu 你好 🙂", 52: "x" * 3000}
    return out


def documents(spark):
    rows = [(i, t, "en", 1) for i, t in texts().items()]
    return spark.createDataFrame([*rows, rows[0], (None, "no id " * 60, None, None)], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
