"""Small document tables made up for the tests, with unusual rows."""

import random

SCHEMA = "doc_id long, text string, source string, row int, line string, size int, id long, hash string"


def texts(seed: int = 1, count: int = 60) -> list[str | None]:
    """Invented texts: copies, near copies, shared passages and lines, long, empty and missing ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéñ漢K") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, out = some(60), []
    for i in range(count):
        text = some(rng.randint(6, 90)) + ("\n" + passage + " " + some(5) if i % 7 == 0 else "")
        if i % 5 == 0 and out:
            old = (out[i // 2] or "x").split(" ")
            old[rng.randrange(len(old))] = rng.choice(words)
            text = " ".join(old)
        out.append(text + ("\n  Shared LINE \t" if i % 3 == 0 else ""))
    return out + [out[1], out[1], None, None, "", " \n\t", "one", "one two", "One  two", some(6000), "ab " * 400,
                  "\n\n\n", "x" * 49, "x" * 50, "x" * 51, "Released under the MIT License.", "GNU General\nPublic (license) cc-by"]


def documents(spark, seed: int = 1, count: int = 60):
    """The texts with distinct ids in mixed order, and columns that clash with internal names."""
    rows = list(enumerate(texts(seed, count)))
    random.Random(seed).shuffle(rows)
    data = [(i, t, None if i % 11 == 0 else f"s{i % 4}", 1, "l", 2, 3, "h") for i, t in rows]
    return spark.createDataFrame(data, SCHEMA).repartition(3), dict(rows)
