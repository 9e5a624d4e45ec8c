"""The line chain against enumerated labellings, and its accuracy on held-out documents made up for the test."""

import random
from itertools import product

import numpy as np
import pyarrow as pa

from modsift.llm import line_quality
from tests.llm.samples import texts


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(4)
    bounds = np.array([0, 1, 6, 8, 12])
    scores, together = rng.normal(0, 2, 12), rng.normal(0, 1, (2, 2))
    good, pairs = line_quality.marginals(scores, together, bounds)
    for a, b in zip(bounds, bounds[1:]):
        total, lines, two = 0.0, np.zeros(b - a), np.zeros((b - a - 1, 2, 2))
        for labels in product((0, 1), repeat=b - a):
            chance = np.exp(sum(s * y for s, y in zip(scores[a:b], labels)) + sum(together[x, y] for x, y in zip(labels, labels[1:])))
            total += chance
            lines += chance * np.array(labels)
            for k, (x, y) in enumerate(zip(labels, labels[1:])):
                two[k, x, y] += chance
        assert np.allclose(good[a:b], lines / total) and np.allclose(pairs[a:b - 1], two / total)
        assert b == 12 or not pairs[b - 1].any()


def test_looks_of_lines():
    lines = line_quality.lines_of(pa.array(["One two two\n\n  \nSTOP! 12\nOne two two", None, "a | b", " \n", "é"]))
    assert lines.bounds.tolist() == [0, 3, 4, 5, 6, 7] and lines.lengths.tolist() == [9, 7, 9, 1, 3, 1, 2]
    looks = dict(zip(line_quality.LOOKS, lines.looks.T))
    assert np.allclose(looks["shouted"], [0, 0.5, 0, 0, 0, 0, 0]) and np.allclose(looks["exclaimed"], [0, 0.5, 0, 0, 0, 0, 0])
    assert np.allclose(looks["same_word"], [1 / 3, 0, 1 / 3, 0, 0, 0, 0]) and looks["repeated_line"].tolist() == [1, 0, 1, 0, 0, 0, 0]
    assert np.allclose(looks["bare"], [0, 0, 0, 0, 1 / 3, 0, 0])
    assert lines.described[0, 1 + 2 * len(looks)] == lines.looks[1, 0]  # the line after it


def labelled(n, seed):
    """Made up: sentences, with menus or shouting in the bad ones."""
    rng = random.Random(seed)

    def sentence():
        return " ".join("".join(rng.choices("aeinrst", k=rng.randint(2, 9))) for _ in range(rng.randint(4, 15))).capitalize() + "."

    rows = []
    for k in range(n):
        lines = [sentence() for _ in range(rng.randint(1, 8))]
        good = rng.random() < 0.7
        if not good:
            noise = [" | ".join(sentence().split()), sentence().upper().replace(" ", "!! ") + "!!"][k % 2]
            lines = lines[:2] + [noise] * rng.randint(1, 3) + lines[2:3]
        rows.append((k, "\n".join(lines), int(good), "x"))
    return rows


def test_held_out_accuracy_and_odd_texts(spark):
    columns = "doc_id int, text string, quality int, draw string"
    known = spark.createDataFrame([*labelled(800, 1), (-1, None, 1, ""), (-2, "x", None, ""), (-3, "x", 7, "")], columns)
    field = line_quality.fit_lines(known, known)
    new = labelled(300, 2)
    odd = [(1000 + k, t, None, "") for k, t in enumerate([*texts(), "word\n" * 200_000])]
    rows = line_quality.score_documents(spark.createDataFrame(new + odd + new[:1], columns), field).collect()
    assert len(rows) == len(new) + len(odd) + 1 and all(0 <= r["score"] <= 1 for r in rows)
    right = [(r["score"] >= 0.7) == bool(r["quality"]) for r in rows if r["doc_id"] < 1000]
    assert np.mean(right) > 0.97
    empty = {r["score"] for r in rows if not (r["text"] or "").strip(" \t\n")}
    assert len(empty) == 1
    again = line_quality.fit_lines(known.repartition(5), known)
    assert np.allclose(again.weights, field.weights)


def test_without_labels_every_text_scores_one_half(spark):
    none = spark.createDataFrame([], "doc_id int, text string, quality int")
    field = line_quality.fit_lines(none, none)
    docs = spark.createDataFrame([("a",), (None,)], "text string")
    assert [r["score"] for r in line_quality.score_documents(docs, field).collect()] == [0.5, 0.5]
    assert line_quality.score_documents(none, field).count() == 0
