"""Small tables made up for the tests: random words with copies, shared passages and odd rows."""

import random

DOCS = "doc_id bigint, text string, source string, n_chars bigint, chunk string, size string, shard string"


def texts(seed=3, n=60):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=20))
    out = []
    for k in range(n):
        t = rng.choices(words, k=rng.choice([1, 3, 13, 40, 120]))
        if k % 4 == 1:
            t[len(t) // 2:len(t) // 2] = [passage]
        out.append(" ".join(t))
        if k % 5 == 2:  # a copy, a near copy and one in capitals
            out += [out[-1], out[-1] + " end", out[-1].upper()]
    line = " ".join(words[:9])
    return out + [None, "", " \t\n ", "word", "A a\x0bb c", "\n".join([line, line, "x", line]), " ".join(words * 12)]


def documents(spark, own=None):
    """Documents with columns whose names the operators also use, null sources and ids in no order."""
    rows = [(k * 7 % 1009, t, None if k % 9 == 0 else f"s{k % 4}", None, "x", None, "y")
            for k, t in enumerate(texts() if own is None else own)]
    return spark.createDataFrame(rows, DOCS)
