"""Replace personal data by made-up values of the same kind, the same value everywhere for the same entity.

A surrogate depends on a secret key and the entity alone, so every task writes
the same one without asking others.  It keeps the entity's format: separators,
length, letter case and script, a card's check digit, a name's gender.  Before
texts are rewritten, all entities of the corpus are checked for collisions: of
those that would share a surrogate, or take one that is a real entity, all but
one draw again.  Only documents that mention such an entity need to be told.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modsift.sources.stored import stored

EMAIL = re.compile(r"[\w.+%-]+@[\w-]+(?:\.[\w-]+)+")
SECRET = re.compile(r"""(?i)\b(?:token|secret|password|passwd|api[_-]?key)\b["']?\s*[=:]\s*["']?([\w+/.-]{8,})""")
NUMBER = re.compile(r"""(?x)(?<![\w.+]) (?:
    (?P<ip> (?:\d{1,3}\.){3}\d{1,3} ) (?!\.?\d)
  # The check digit tells where a card number ends; years begin none.
  | (?P<card> (?!(?:19|20)\d\d[ -]) \d{4}(?:[ -]?\d){9} | \d{3}(?:[ -]\d{3}){3}[ -]\d{4}(?!\d) )
  | (?P<social> (?!97[89]-\d\d-\d{4}-) \d{3}-\d{2}-\d{4} ) (?!\w)  # no book number
  | (?P<phone> \+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}
             | \+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}
             | \(\d{3}\)\ ?\d{3}[ .-]\d{4} | \d{3}(?:-\d{3}-|\.\d{3}\.|\ \d{3}\ )\d{4} ) (?!\w) )""")
GROUP = re.compile(r"[ -]?(\d+)")
LONG_NUMBER = re.compile(r"(?<![\w.+])\d(?:[ -]?\d){12,18}(?!\w)")
# Titles before a name, with the gender they tell.
TITLES = {"Mr": "m", "Herr": "m", "Sr": "m", "Monsieur": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f",
          "Sra": "f", "Mme": "f", "Madame": "f", "Dr": "", "Prof": "", "Г-н": "m", "Г-жа": "f"}
NAME = re.compile(r"\b(" + "|".join(sorted(TITLES, key=len, reverse=True)) + r")\b\.? ((?:[^\W\d_a-z][^\W\d_]+[ -]?){1,3})")
# Consonants, vowels, and the ending that marks a woman's given name, by script.
SCRIPTS = {"LATIN": ("bdfgklmnprstvz", "aeiou", "a"), "CYRILLIC": ("бвгдзклмнпрст", "аеиоу", "а"),
           "GREEK": ("βγδζκλμνπρστ", "αειου", "α")}
ROOMY = 3  # attempts in the entity's own length
ENTITIES = "text_hash bigint, kind string, entity string"


def luhn(digits: str) -> int:
    """Sum of a card number's digits, every second from the right doubled; valid numbers give a multiple of 10."""
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits)))


def card_end(text: str, start: int) -> int | None:
    """Where the card number that begins at ``start`` ends: after the first group of digits with which the check digit is right.

    Only the last group may have fewer than four digits (three if the first has three), so rows of small numbers are no cards.
    """
    digits, end, least = "", start, min(4, len(GROUP.match(text, start)[1]))
    while (group := GROUP.match(text, end)) and len(digits + group[1]) <= 19:
        digits, end = digits + group[1], group.end()
        if len(digits) >= 13 and luhn(digits) % 10 == 0 and not re.match(r"\w", text[end:end + 1]):
            return end
        if len(group[1]) < least:
            break
    return None


def numbers(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, entity) of the personal numbers in a text, also where other digits stand right beside them."""
    spans, at = [], 0
    while m := NUMBER.search(text, at):
        kind, start, end = m.lastgroup, m.start(), m.end()
        if kind == "card":
            end = card_end(text, start)
        elif kind == "ip" and max(map(int, m[0].split("."))) > 255:
            end = None
        if end:
            spans.append((start, end, kind, m[0] if kind == "ip" else re.sub(r"\D", "", text[start:end])))
        at = end or start + 1  # the next group of digits may begin a number
    # What is left between them can be a card number in any other grouping, if it is one as a whole.
    for a, b in zip([0, *(s[1] for s in spans)], [*(s[0] for s in spans), len(text)]):
        for m in LONG_NUMBER.finditer(text, a, b):
            digits = re.sub(r"\D", "", m[0])
            if luhn(digits) % 10 == 0:
                spans.append((*m.span(), "card", digits))
    return spans


def found(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, entity) of all personal data in a text, in order and without overlaps."""
    spans = []
    if "@" in text:
        spans += [(*m.span(), "email", m[0].lower()) for m in EMAIL.finditer(text)]
    if "=" in text or ":" in text:
        spans += [(*m.span(1), "secret", m[1]) for m in SECRET.finditer(text)]
    if re.search(r"\d", text):
        spans += numbers(text)
    names: dict[str, str] = {}
    for m in NAME.finditer(text):
        *given, last = m[2].replace("-", " ").split()
        names.update({n: f"given{TITLES[m[1]]}" for n in given if n not in names})
        names[last] = "surname"
    if names:  # also where they stand without a title
        every = re.compile(r"\b(?:" + "|".join(map(re.escape, sorted(names, key=len, reverse=True))) + r")\b")
        spans += [(*m.span(), names[m[0]], m[0].casefold()) for m in every.finditer(text)]
    kept, end = [], 0
    for span in sorted(spans, key=lambda s: (s[0], -s[1])):
        if span[0] >= end:
            kept.append(span)
            end = span[1]
    return kept


class Draw:
    """A keyed stream of choices for one entity."""

    def __init__(self, key: bytes, kind: str, entity: str, attempt: int) -> None:
        self.seed, self.turn, self.rest = f"{kind}\0{entity}\0{attempt}".encode(), 0, 0
        self.key = key

    def __call__(self, options: str) -> str:
        if self.rest < 1 << 64:
            self.rest = int.from_bytes(hmac.digest(self.key, self.seed + b"%d" % self.turn, hashlib.sha256))
            self.turn += 1
        self.rest, k = divmod(self.rest, len(options))
        return options[k]


def _script(letter: str) -> str:
    name = unicodedata.name(letter, "LATIN").split()[0]
    return name if name in SCRIPTS else "LATIN"


def _shaped(text: str, draw: Draw, hexadecimal: bool = False) -> str:
    """Digits for digits and letters for letters, in the same script and case; everything else stays."""
    out = []
    for c in text:
        if c.isdigit():
            out.append(draw("0123456789"))
        elif c.isalpha():
            consonants, vowels, _ = SCRIPTS[_script(c)]
            new = draw("abcdef" if hexadecimal else consonants + vowels)
            out.append(new.upper() if c.isupper() else new)
        else:
            out.append(c)
    return "".join(out)


def surrogate(key: bytes, kind: str, entity: str, attempt: int = 0) -> str:
    """The entity's replacement in its canonical form (digits only for phone and card numbers).

    Short formats have fewer replacements than there may be entities.  From
    attempt ``ROOMY`` on, each attempt is one letter, digit or syllable longer than the one
    before, so that entities find different ones however many there are.
    """
    draw, more = Draw(key, kind, entity, attempt), max(0, attempt - ROOMY + 1)
    if kind == "email":
        local, _, domain = entity.partition("@")
        return _shaped(local + "a" * more, draw) + "@" + _shaped(domain.split(".")[0], Draw(key, "domain", domain, 0)) + ".example"
    if kind == "ip":  # a private network, then with a port
        address = "10." + ".".join(str(int(draw("01") + draw("0123456789") + draw("0123456789"))) for _ in range(3))
        return address + (":" + draw("123456789") if more else "") + "".join(draw("0123456789") for _ in range(more))
    if kind == "card":
        body = entity[0] + "".join(draw("0123456789") for _ in range(len(entity) - 2 + more))
        return body + str(-luhn(body + "0") % 10)
    if kind == "phone":  # country or area code stays plausible with its first digit
        return entity[:1] + "".join(draw("23456789" if k == 0 else "0123456789") for k in range(len(entity) - 1 + more))
    if kind.startswith("given") or kind == "surname":
        consonants, vowels, feminine = SCRIPTS[_script(entity[0])]
        name = "".join(draw(consonants) + draw(vowels) for _ in range(3 + more))
        return name + (feminine if kind == "givenf" and name[-1] != feminine else "" if kind == "givenf" else draw(consonants))
    return _shaped(entity + ("0" if kind == "social" else "a") * more, draw, hexadecimal=re.fullmatch(r"[0-9a-fA-F]+", entity) is not None)


def _in_place(original: str, kind: str, new: str) -> str:
    """The canonical surrogate written as the original was."""
    if kind in ("phone", "card", "social"):
        digits = iter(new)
        return "".join(next(digits) if c.isdigit() else c for c in original) + "".join(digits)
    if kind.startswith("given") or kind == "surname":
        return new.upper() if original.isupper() else new.capitalize()
    return new


def rewritten(text: str, key: bytes, attempts: dict[str, int]) -> tuple[str, int]:
    """``text`` with surrogates, and how many entities were replaced."""
    parts, end, spans = [], 0, found(text)
    for start, stop, kind, entity in spans:
        new = surrogate(key, kind, entity, attempts.get(f"{kind}:{entity}", 0))
        parts += [text[end:start], _in_place(text[start:stop], kind, new)]
        end = stop
    return "".join([*parts, text[end:]]), len(spans)


def redrawn_entities(entities: DataFrame, key: bytes) -> DataFrame:
    """(kind, entity, attempt) of the entities that must not take their first surrogate."""
    @F.pandas_udf("string")
    def drawn(kind: pd.Series, entity: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, *x) for x in zip(kind, entity, attempt)], dtype=object)

    state = stored(entities.withColumn("attempt", F.lit(0))
                   .withColumn("new", drawn("kind", "entity", "attempt")))
    real = entities.select("kind", F.col("entity").alias("new"), F.lit(True).alias("_real"))
    while True:
        # An entity keeps a surrogate that no real entity has and no smaller entity wants.
        owners = state.groupBy("kind", "new").agg(F.min("entity").alias("_owner"), F.count("*").alias("_n")) \
            .join(real, ["kind", "new"], "left").where("_n > 1 OR _real")
        clashes = stored(state.join(owners, ["kind", "new"]).where("_real OR entity != _owner").select("kind", "entity", "attempt"))
        if clashes.isEmpty():
            return state.where("attempt > 0").select("kind", "entity", "attempt")
        again = clashes.withColumn("attempt", F.col("attempt") + 1).withColumn("new", drawn("kind", "entity", "attempt"))
        state = stored(state.join(clashes.select("kind", "entity"), ["kind", "entity"], "left_anti")
                       .unionByName(again.select(*state.columns)))


def replace_personal_data(docs: DataFrame, key: bytes, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """``docs`` with surrogates in ``text_col``, and the number of replaced mentions in ``count_col``.

    Finds e-mail and IP addresses, phone, card and social security numbers,
    secrets after a word that announces them, and names after a title.  Equal
    entities get equal surrogates in all documents, different ones different
    ones.  Null texts stay null; all other columns and repeated rows stay.
    """
    # Equal texts mention the same entities, so a text's hash serves to tell it which of them draw again.
    table = docs.withColumn("_text_hash", F.xxhash64(text_col))

    def mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {(row, kind, entity) for row, text in zip(batch["text_hash"].to_pylist(), batch["text"])
                    for *_, kind, entity in found(text.as_py() or "")}
            yield pa.RecordBatch.from_pylist([dict(zip(("text_hash", "kind", "entity"), r)) for r in rows], schema=pa.schema(
                [("text_hash", pa.int64()), ("kind", pa.string()), ("entity", pa.string())]))

    said = stored(table.select(F.col("_text_hash").alias("text_hash"), F.col(text_col).alias("text")).mapInArrow(mentions, ENTITIES))
    redrawn = redrawn_entities(said.select("kind", "entity").distinct(), key)
    told = stored(said.join(redrawn, ["kind", "entity"]).dropDuplicates().groupBy(F.col("text_hash").alias("_told")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "kind", "entity"), "attempt"))).alias("_attempts")))

    @F.pandas_udf("text string, n int")
    def replaced(texts: pd.Series, attempts: pd.Series) -> pd.DataFrame:
        new = [(None, 0) if t is None else rewritten(t, key, dict(a or {})) for t, a in zip(texts, attempts)]
        return pd.DataFrame(new, columns=["text", "n"])

    out = table.join(told, F.col("_text_hash") == F.col("_told"), "left").withColumn("_new", replaced(text_col, "_attempts"))
    return out.select(*[F.col("_new.text").alias(c) if c == text_col else F.col(c) for c in docs.columns],
                      F.col("_new.n").alias(count_col))
