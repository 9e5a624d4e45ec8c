"""Document operators against plain Python versions, on small made-up texts."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from modsift.llm import jaccard, mixing, packing, quality, shards, spans, surrogates
from tests.llm.samples import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


@pytest.fixture(scope="module")
def words(docs):
    return {r["doc_id"]: WORD.findall(r["text"] or "") for r in docs.collect()}


def test_smallest_capacity():
    sizes = [5, 1, 9, 2, 2, 7, 4, 4]
    for n in range(1, 10):
        capacity, cuts = shards.minimax_cuts(sizes, n)
        parts = [sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts)]
        assert len(cuts) == n and sum(parts) == sum(sizes) and max(parts) == capacity

        def needed(most):
            count, room = 0, 0
            for s in sizes:
                count, room = (count, room - s) if s <= room else (count + 1, most - s)
            return count

        assert needed(capacity) <= n and (capacity == max(sizes) or needed(capacity - 1) > n)


def test_shards_keep_equal_texts_together(docs):
    text = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = shards.shard_by_bytes(docs, 5).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(text)
    slots, home = defaultdict(list), {}
    for r in rows:
        assert r["size"] == len(text[r["doc_id"]].encode()) + 8
        assert r["text_crc32"] == zlib.crc32(text[r["doc_id"]].encode())
        assert home.setdefault(text[r["doc_id"]], r["shard"]) == r["shard"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_repeated_spans(docs, words):
    first = {}
    for k in sorted(words):
        for i in range(len(words[k]) - 12):
            first.setdefault(tuple(words[k][i:i + 13]), k)
    removed = 0
    for r in spans.remove_repeated_spans(docs).collect():
        own = words[r["doc_id"]]
        stay = [True] * len(own)
        for i in range(len(own) - 12):
            if first[tuple(own[i:i + 13])] < r["doc_id"]:
                stay[i:i + 13] = [False] * 13
        kept = [w for w, s in zip(own, stay) if s]
        assert (r["n_words"], r["kept_text"]) == (len(own), " ".join(kept))
        removed += r["n_removed"]
    assert removed > 100


@pytest.mark.parametrize(("shingle", "percent"), [(4, 85), (5, 80)])
def test_similar_sets(docs, words, shingle, percent):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for k, own in words.items():
        own = [w.translate(lower) for w in own]
        sets[k] = {tuple(own[i:i + shingle]) for i in range(max(1, len(own) - shingle + 1))} if own else set()
    low = {k: k for k in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            low[a] = low[b] = min(low[a], low[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.link_similar(docs, shingle, percent).collect()}
    assert got == {k: (len(s), low[k]) for k, s in sets.items()}
    assert len(linked) > 10


def test_large_groups_meet_in_blocks(spark, monkeypatch):
    # Near copies made up for the test: a chain in which only neighbours are similar enough.
    base = [f"w{k}" for k in range(60)]
    chain = [" ".join(base[k:k + 40]) for k in range(20)]
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 4)
    rows = jaccard.link_similar(documents(spark, chain), 4, 85).collect()
    assert {r["component_id"] for r in rows} == {0}


def test_mix_meets_its_targets(docs, words):
    rows = mixing.mix_sources(docs, [5.0, 2.0, 1.0], share=1.5, most=2.0).collect()
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        assert r["size"] == len(words[r["doc_id"]]) and r["taken"] == r["copies"] * r["size"] <= 2 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        size[source[r["doc_id"]]] += r["size"]
        target[source[r["doc_id"]]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for s in target:
        assert target[s] <= 2 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= max(60, 0.1 * target[s])
    again = mixing.mix_sources(docs, [5.0, 2.0, 1.0], share=1.5, most=2.0).collect()
    assert sorted(rows) == sorted(again)


def test_mix_with_very_long_documents(spark):
    # Made up: in each source one document holds as many words as the hundred others together.
    rows = [(s * 1000 + k, "w " * (1000 if k == 0 else 10), f"s{s}") for s in range(6) for k in range(101)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix_sources(docs, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0], share=0.5)
    taken, target = Counter(), {}
    for r in mixed.collect():
        taken[r["doc_id"] // 1000] += r["taken"]
        target[r["doc_id"] // 1000] = r["target"]
    assert len(target) == 6 and all(abs(taken[s] - target[s]) <= 5 for s in target)


def test_documents_are_taken_as_often_as_their_chances_say(spark):
    # Made up: four lengths in one source, of which half the words are wanted.
    docs = spark.createDataFrame([(k, "w " * (4, 16, 64, 256)[k % 4], "s") for k in range(800)], "doc_id bigint, text string, source string")
    taken, chances = Counter(), {}
    for seed in range(6):
        rows = mixing.mix_sources(docs, [1.0], share=0.5, seed=seed).groupBy("size").agg(
            F.sum("copies").alias("n"), F.min("chance").alias("low"), F.max("chance").alias("high"), F.first("target").alias("target")).collect()
        assert abs(sum(r["n"] * r["size"] for r in rows) - rows[0]["target"]) <= 0.01 * rows[0]["target"]
        for r in rows:
            assert r["low"] == r["high"]
            taken[r["size"]] += r["n"]
            chances[r["size"]] = r["low"]
    assert sum(200 * n * p for n, p in chances.items()) == pytest.approx(0.5 * 200 * 340)
    assert chances[4] > chances[16] > chances[64] > chances[256] > 0.4
    for size, p in chances.items():
        assert abs(taken[size] / 1200 - p) < 0.06


def test_repeated_words_and_cascade(docs, words):
    text = F.coalesce("text", F.lit(""))
    for r in docs.select("doc_id", quality.n_repeat_words(text).alias("n")).collect():
        own, covered = words[r["doc_id"]], set()
        seen = Counter(tuple(own[i:i + 8]) for i in range(len(own) - 7))
        for i in range(len(own) - 7):
            if seen[tuple(own[i:i + 8])] > 1:
                covered.update(range(i, i + 8))
        assert r["n"] == len(covered)
    rules = quality.base_rules(text) | quality.noise_rules(text)
    broken = {r["doc_id"] for r in quality.first_broken_rule(docs, rules).where("broken_rule IS NOT NULL").collect()}
    each = docs.select("doc_id", F.greatest(*[c.cast("int") for c in rules.values()]).alias("any")).collect()
    assert broken == {r["doc_id"] for r in each if r["any"]}


def test_packed_tokens(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    want = {r["doc_id"]: np.array(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2], "<u4")
            for r in docs.collect()}
    rows = packing.pack(packing.tokenised_pieces(docs, path, 2, sequence=512), sequence=512, class_tokens=8).collect()
    held, places = Counter(), defaultdict(list)
    for r in rows:
        ids = want[r["doc_id"]]
        assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes())
        held[r["doc_id"]] += r["length"]
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert held == {k: len(v) for k, v in want.items()}
    for spots in places.values():
        ends = np.cumsum([n for _, n in sorted(spots)])
        assert [o for o, _ in sorted(spots)] == [0, *ends[:-1]] and ends[-1] <= 512


@pytest.mark.parametrize("tokens", [5, 17, 33])
def test_short_documents_leave_little_padding(spark, tokens):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a "), tokens - 1).alias("text"))
    rows = packing.pack(packing.tokenised_pieces(docs, path, 2))
    length, sequences, shortest = rows.agg(F.sum("length"), F.count_distinct("sequence_id"), F.min("doc_tokens")).first()
    assert shortest >= tokens and length == 6000 * shortest
    # A last, partly filled bundle for each of 8 tasks and a last sequence come on top.
    assert sequences <= 1.02 * length / 4096 + 2


# Personal data below is made up for the test; the card number has a right check digit.
PRIVATE = ["Mail Jo.Do@corp.example or +1 (212) 555-0143 now", "card 4111 1111 1111 1111, ip 192.0.2.77!",
           "Mrs Ada Byron met Mr Byron. Byron left", "again jo.do@corp.example", "order 1234567812345678 of 2024-05-06"]


def test_surrogates_keep_format_and_identity(spark):
    rows = surrogates.replace_personal_data(documents(spark, PRIVATE), b"test").orderBy("doc_id").collect()
    mail, card, names, again, order = [r["text"] for r in rows]
    assert order == PRIVATE[4] and [r["n_replaced"] for r in rows] == [2, 2, 4, 1, 0]
    m = re.fullmatch(r"Mail (\S+@\S+) or \+1 \(\d{3}\) \d{3}-\d{4} now", mail)
    assert m and again == f"again {m[1]}" and "corp" not in m[1]
    digits = re.fullmatch(r"card (4\d{3} \d{4} \d{4} \d{4}), ip 10\.\d+\.\d+\.\d+!", card)[1].replace(" ", "")
    assert surrogates.luhn(digits) % 10 == 0 and digits != "4111" + "1" * 12
    given, a, b, c = re.fullmatch(r"Mrs (\w+) (\w+) met Mr (\w+)\. (\w+) left", names).groups()
    assert a == b == c != "Byron" and given.endswith("a")


# Personal data made up for the test, beside dates, codes and each other; what has to be found stands in brackets.
CROWDED = ["[4111 1111 1111 1111] 12/27", "[4111 1111 1111 1111] 123", "[4111-1111-1111-1111]-2027", "12 [4111111111111111]",
           "2024-05-06 [4111 1111 1111 1111] [5500 0000 0000 0004]", "[3782 822463 10005] 1234 [212-555-0143]",
           "[555-123-4567] [555-987-6543]", "[555-123-4567] 2024-05-06", "7 [212 555 0143] 12", "[212 555 0143] [212 555 0144]",
           "[+1 212 555 0143] 2024-05-06", "[078-05-1120] [078-05-1121] 2024", "[078-05-1120]-12 [078-05-1121]-[555-123-4567]",
           "[411 111 111 111 1111] [(212) 555-0143] 5", "978-81-7525-766-5", "10 20 30 40 50 60 70 80 91", "2001 2002 2003 2004 2005 2006"]


@pytest.mark.parametrize("marked", CROWDED)
def test_personal_numbers_beside_other_digits(marked):
    text = re.sub(r"[][]", "", marked)
    want = re.findall(r"\[(.*?)\]", marked)
    assert [text[a:b] for a, b, *_ in surrogates.found(text)] == want


def test_colliding_surrogates_are_drawn_again(spark, monkeypatch):
    entities = spark.createDataFrame([("ip", f"192.0.2.{k}") for k in range(40)], "kind string, entity string")
    taken = surrogates.surrogate(b"test", "ip", "192.0.2.1")  # one entity's surrogate is itself a real address
    entities = entities.union(spark.createDataFrame([("ip", taken)], entities.schema))
    attempts = {r["entity"]: r["attempt"] for r in surrogates.redrawn_entities(entities, b"test").collect()}
    assert attempts == {"192.0.2.1": 1}


def test_empty_tables(spark):
    none = documents(spark, [])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for out in (shards.shard_by_bytes(none, 3), spans.remove_repeated_spans(none), jaccard.link_similar(none),
                mixing.mix_sources(none, [1.0]), surrogates.replace_personal_data(none, b"test"),
                packing.pack(packing.tokenised_pieces(none, path, 2)),
                quality.first_broken_rule(none, quality.base_rules(F.col("text")))):
        assert out.count() == 0
