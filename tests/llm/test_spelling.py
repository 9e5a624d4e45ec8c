"""Spelling variants against comparing every two words, on words made up for the test."""

import random
import re
import zlib
from collections import Counter
from itertools import combinations

from modsift.llm import spelling
from tests.llm.samples import documents


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def words(n, seed=1):
    rng = random.Random(seed)
    out = {"aaaaaa", "aaaaaaa", "aaaaaaaa", "aaabaaa", "ababab", "bababa", "abababa", "éßabcd", "éßabd"}
    while len(out) < n:
        w = "".join(rng.choice("abcé") for _ in range(rng.randint(4, 9)))
        out |= {w, w[:2] + w[3:] if len(w) > 4 else w, w[:3] + "b" + w[4:], w + "c"}
    return sorted(out)


def test_pivots_are_cheapest():
    rng = random.Random(2)
    for _ in range(300):
        costs = {at: rng.randint(1, 9) for at in rng.sample(range(8), rng.randint(3, 6))}
        a, b = spelling.disjoint_pivots(costs)
        assert b - a >= 2 and costs[a] + costs[b] == min(costs[x] + costs[y] for x in costs for y in costs if y - x >= 2)


def test_near_words_forms_and_roots(spark):
    rng = random.Random(3)
    n = {w: rng.choice([1, 1, 2, 5, 6, 25, 30, 200]) for w in words(500)}
    near = {w: [] for w in n}
    for a, b in combinations(n, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= 5 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = spelling.spelling_groups(spark.createDataFrame(list(n.items()), "word string, n bigint")).collect()
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in got} == {
        w: (n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}
    assert len(got) == len(n) and sum(root(w) != form[w] for w in n if form[w]) > 5


def test_no_vocabulary_is_broadcast(spark):
    table = spark.createDataFrame([(w, 9) for w in words(50)], "word string, n bigint")
    for result in (spelling.near_words(table), spelling.spelling_groups(table)):
        result.collect()
        assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()


def test_counted_words(spark):
    docs = documents(spark)
    expected = Counter()
    for r in docs.collect():
        for w in re.findall("[A-Za-zÀ-ÿ]+", r["text"] or ""):
            w = "".join(c.lower() if c < "\x80" else c for c in w)
            h = zlib.crc32(f"{r['doc_id']}:{w}".encode())
            expected[w if h % 7 else w[:h % len(w)] + w[h % len(w) + 1:]] += 1
    got = spelling.counted_words(docs, least_letters=4, least_count=3, misspelt=7)
    assert {r["word"]: r["n"] for r in got.collect()} == {w: n for w, n in expected.items() if len(w) >= 4 and n >= 3}


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (None, "short w0rds")], "doc_id int, text string")
    assert spelling.spelling_groups(spelling.counted_words(docs)).count() == 0
