"""Template similarity: closed form against a literal per-message TF-IDF refit, and the hashed variant."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from modsift.functions.text import normalize_text
from modsift.operators import similarity as sim
from modsift.operators.approx_similarity import approximate_best_template, ngram_ids, template_tier
from tests.helpers import message, table

# Made-up scam-like templates and messages for the test.
TEMPLATES = [
    (0, "giveaway", "Giving away my old laptop, DM me if interested!"),
    (1, "crypto", "Claim your free tokens now, connect your wallet"),
    (2, "giveaway", "Free camera to a good home, first come first served"),
    (3, "empty", "🎉🎉"),
]
MESSAGES = [
    "giving away my laptop dm me",
    "claim free tokens wallet now now now",
    "what time is the meeting",
    "",
    None,
    "aa",
    "camera camera camera free home",
]


def grams(text):
    out = []
    for w in text.split(" "):
        if not w:
            continue
        p = f" {w} "
        for n in (3, 4, 5):
            if len(p) <= n:
                out.append(p)
                break
            out += [p[i:i + n] for i in range(len(p) - n + 1)]
    return Counter(out)


def refit(message_norm, template_norms):
    """Fit smooth-idf TF-IDF on [message] + templates, return cosine with each template."""
    docs = [grams(message_norm)] + [grams(t) for t in template_norms]
    n = len(docs)
    df = Counter()
    for d in docs:
        df.update(d.keys())
    vecs = []
    for d in docs:
        v = {g: c * (math.log((1 + n) / (1 + df[g])) + 1) for g, c in d.items()}
        norm = math.sqrt(sum(x * x for x in v.values()))
        vecs.append({g: x / norm for g, x in v.items()} if norm else {})
    m = vecs[0]
    return [sum(m.get(g, 0.0) * x for g, x in t.items()) for t in vecs[1:]]


@pytest.fixture(scope="module")
def frames(spark):
    temps = table(spark, "scam_templates", [{"template_idx": i, "category": c, "text": t} for i, c, t in TEMPLATES])
    msgs = table(spark, "chat_messages", [message(i + 1, t) for i, t in enumerate(MESSAGES)])
    return temps, msgs


def test_wb_ngrams_match_python(spark):
    texts = ["giving away my laptop", "a bb ccc dddd eeeee", "x"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, normalized string")
    got = {}
    for r in sim.ngram_counts(df, "id").collect():
        got.setdefault(r["id"], Counter())[r["ngram"]] = r["count"]
    for i, t in enumerate(texts):
        assert got[i] == grams(t)
        assert ngram_ids(t) == Counter({xxhash.xxh64_intdigest(g): c for g, c in grams(t).items()})


def test_ngrams_are_counted_where_their_text_lies(spark):
    texts = ["giving away my laptop", "a bb ccc dddd eeeee a", "x", "", None, "\U0001F600a b"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, normalized string")
    counts = sim.row_ngram_counts(df, "id")
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, sim.ngram_counts(df, "id").collect()))
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()


def test_word_repeated_in_many_texts_is_cut_once(monkeypatch):
    cut, word_ngrams = [], sim.word_ngrams
    monkeypatch.setattr(sim, "word_ngrams", lambda word: cut.append(word) or word_ngrams(word))
    texts = ["left out", "free camera", "free  free", None, "", "a free camera", "free camera"]
    ids = pa.array([9, 1, 2, 3, 4, None, 1])  # also without an id, or with another text's
    got = sim.batch_ngram_counts(ids.slice(1), pa.array(texts).slice(1), ["id", "ngram", "count"])
    assert sorted(cut) == ["a", "camera", "free"]
    want = Counter((i, g, c) for i, t in zip(ids.to_pylist()[1:], texts[1:], strict=True) for g, c in grams(t or "").items())
    assert Counter(tuple(r.values()) for r in got.to_pylist()) == want
    nothing = sim.batch_ngram_counts(pa.array([1, 2]), pa.array(["", None], pa.string()), ["id", "ngram", "count"])
    assert nothing.num_rows == 0 and nothing.schema == got.schema


def test_closed_form_equals_refit(spark, frames):
    temps, msgs = frames
    rows = {r["message_id"]: r for r in sim.best_template(msgs, sim.TemplateIndex(temps)).collect()}
    norm_t = [r["normalized"] for r in sim.template_catalog(temps).orderBy("template_idx").collect()]
    norm_m = {r[0]: r[1] for r in msgs.select("message_id", normalize_text(F.col("content"))).collect()}
    for mid, text in norm_m.items():
        r = rows[mid]
        if not text:
            assert r["max_similarity"] == 0.0 and r["matched_category"] is None
            continue
        sims = [round(s, 6) for s in refit(text, norm_t)]
        best = max(sims)
        idx = sims.index(best)
        assert r["max_similarity"] == pytest.approx(best, abs=1e-6)
        assert r["matched_template_idx"] == TEMPLATES[idx][0]
        assert r["matched_category"] == TEMPLATES[idx][1]


def test_row_scores_equal_joins(spark, frames):
    temps, msgs = frames
    in_row, joined = (sim.best_template(msgs, sim.TemplateIndex(temps, most)) for most in (len(TEMPLATES), 1))
    assert "Exchange" not in in_row._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, in_row.collect())) == sorted(tuple(r[c] for c in in_row.columns) for r in joined.collect())


def test_no_templates_gives_zero(spark, frames):
    _, msgs = frames
    empty = table(spark, "scam_templates", [])
    rows = sim.best_template(msgs, sim.TemplateIndex(empty)).collect()
    assert all(r["max_similarity"] == 0.0 and r["matched_category"] is None for r in rows)


def test_hashed_variant_within_tolerance(spark, frames):
    temps, msgs = frames
    exact = {r["message_id"]: r for r in sim.best_template(msgs, sim.TemplateIndex(temps)).collect()}
    approx = {r["message_id"]: r for r in approximate_best_template(msgs, temps).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        a = approx[k]
        assert abs(a["max_similarity"] - e["max_similarity"]) <= 0.02
        assert a["matched_category"] == e["matched_category"]
        assert a["reasons"] == e["reasons"]


def test_random_texts_against_refit(spark):
    rnd = random.Random(3)
    vocab = ["free", "laptop", "claim", "wallet", "dm", "me", "now", "giving", "away", "the", "a", "good", "home"]
    temps_rows = [{"template_idx": i, "category": f"c{i % 3}", "text": " ".join(rnd.choices(vocab, k=6))}
                  for i in range(6)]
    msgs_rows = [message(i, " ".join(rnd.choices(vocab, k=rnd.randint(1, 9)))) for i in range(1, 40)]
    temps = table(spark, "scam_templates", temps_rows)
    msgs = table(spark, "chat_messages", msgs_rows)
    got = {r["message_id"]: r for r in sim.best_template(msgs, sim.TemplateIndex(temps)).collect()}
    for m in msgs_rows:
        sims = [round(s, 6) for s in refit(m["content"], [t["text"] for t in temps_rows])]
        assert got[m["message_id"]]["max_similarity"] == pytest.approx(max(sims), abs=1e-6)
        assert got[m["message_id"]]["matched_template_idx"] == sims.index(max(sims))


def test_more_templates_than_the_hashed_index_takes(spark, frames):
    temps, msgs = frames

    def found(limit):
        return {r["message_id"]: r.asDict() for r in approximate_best_template(msgs, temps, limit=limit).collect()}

    assert "template_match" in template_tier(temps, limit=1) and "template_scorer" in template_tier(temps)
    assert found(1) == found(len(TEMPLATES))
