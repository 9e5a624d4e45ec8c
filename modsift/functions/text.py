"""Text functions as native Spark Columns (JVM side, whole-stage codegen).

Regular expressions use ``(?U)`` so that ``\\s``, ``\\d`` and ``\\b`` follow
Unicode classes like Python's ``re`` on ``str``; whitespace classes add
U+001C..U+001F, which Python counts as whitespace and Java does not.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() sees it.
WS = r"[\s\x1c-\x1f]"

APOSTROPHES = "'‘’‛′`"
# ASCII characters outside the matching alphabet that part words; upper case is gone by then.
PARTING = "".join(c for c in map(chr, range(1, 128)) if c not in APOSTROPHES and not re.match("[A-Za-z0-9@%]", c))


def normalize_text(raw: Column) -> Column:
    """Canonical matching form of a message: only ``[a-z0-9@% ]``, single blanks, trimmed.

    Steps, in order: lower-case; pad ``@everyone`` / ``@here`` (at a word end)
    with blanks; ``mac book``, also with dashes (ASCII and U+2010..U+2015), to
    ``macbook``; drop apostrophes and their look-alikes; every other run of
    characters outside the alphabet to one blank; trim.  Null gives ''.
    """
    t = F.lower(F.coalesce(raw, F.lit("")))
    # The Unicode-aware patterns only run on texts that can match them.
    t = F.when(t.contains("@"), F.regexp_replace(t, r"(?U)(@(?:everyone|here))\b", " $1 ")).otherwise(t)
    t = F.when(t.contains("mac"), F.regexp_replace(t, r"(?U)\bmac[\s\x1c-\x1f\-‐-―]+book\b", "macbook")).otherwise(t)
    # A pattern of all characters outside the alphabet would take most of the time of a detection.
    t = F.translate(t, PARTING + APOSTROPHES, " " * len(PARTING))
    t = F.regexp_replace(t, r"[^\x01-\x7f]+", " ")
    return F.trim(F.regexp_replace(t, " {2,}", " "))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (Python ``str.strip()``)."""
    return F.regexp_replace(c, "(?U)^" + WS + "+|" + WS + "+$", "")


def decimal_number(c: Column) -> Column:
    """A number written in decimal digits, with or without exponent, as double; null for any other text.

    A plain cast would also take Java's number suffixes ("12d") and words such as NaN.
    """
    v = strip_ws(c)
    return F.when(v.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), v.try_cast("double"))


def is_blank(c: Column) -> Column:
    """True when null, empty or only whitespace."""
    return c.isNull() | (F.length(strip_ws(c)) == 0)


def dedup_key(raw: Column) -> Column:
    """Duplicate-detection key: lower-cased, whitespace runs folded to one blank, trimmed."""
    t = F.lower(F.coalesce(raw, F.lit("")))
    t = F.regexp_replace(t, "(?U)" + WS + "+", " ")
    return F.trim(t)


# A phone-like run: a digit, at least seven digits / blanks / ( ) . -, then a
# digit, with no digit directly before or after (an optional + may precede).
PHONE_PATTERN = r"(?U)(?<!\d)\+?\d[\d\s\x1c-\x1f().-]{7,}\d(?!\d)"


def phone_contact(raw: Column, normalized: Column) -> Column:
    """Asks to be reached by phone or chat app: '[phone]' placeholder, 'whatsapp', or a phone-like number."""
    r = F.coalesce(raw, F.lit(""))
    return (
        F.lower(r).contains("[phone]")
        | normalized.contains("whatsapp")
        | r.rlike(PHONE_PATTERN)
    )


def has_link(raw: Column) -> Column:
    lowered = F.lower(F.coalesce(raw, F.lit("")))
    return lowered.contains("http://") | lowered.contains("https://")


def code_point_length(c: Column) -> Column:
    return F.length(c)


def truncate_with_ellipsis(c: Column, limit: int) -> Column:
    """Keep texts up to ``limit`` code points; longer ones become their first ``limit - 3`` plus '...'."""
    return F.when(F.length(c) > limit, F.concat(F.substring(c, 1, limit - 3), F.lit("..."))).otherwise(c)


def word_count(raw: Column) -> Column:
    """Pieces of the text split on whitespace runs, empty pieces ignored."""
    stripped = strip_ws(F.coalesce(raw, F.lit("")))
    return F.when(stripped == "", F.lit(0)).otherwise(F.size(F.split(stripped, "(?U)" + WS + "+"))).cast("int")


# Label fragments upper-cased after title-casing (Dm, Id, Ml, Url).
HUMANIZE_UPPER = [("Dm", "DM"), ("Id", "ID"), ("Ml", "ML"), ("Url", "URL")]


def title_case(c: Column) -> Column:
    """Python ``str.title()`` for ASCII text: a letter after a non-letter is upper-cased, others lower-cased."""
    pieces = F.regexp_extract_all(c, F.lit("([A-Za-z]+|[^A-Za-z]+)"), 1)
    titled = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike("^[A-Za-z]"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.array_join(titled, "")


def humanize_label(c: Column) -> Column:
    """Reason code to display text: '_' to blank, ':' to ': ', title case, then DM/ID/ML/URL upper-cased."""
    t = F.replace(F.replace(c, F.lit("_"), F.lit(" ")), F.lit(":"), F.lit(": "))
    t = title_case(t)
    for old, new in HUMANIZE_UPPER:
        t = F.replace(t, F.lit(old), F.lit(new))
    return t


# Separator for building name lists; never part of a reason or normalised phrase.
LIST_SEPARATOR = "\u0001"


def names_where(pairs: list[tuple[Column, str | Column]]) -> Column:
    """Array of the names whose condition holds, in the given order.

    Built with ``concat_ws`` (which skips nulls) and ``split``, both of which
    stay in whole-stage codegen; ``filter``/``array_compact`` would not.
    """
    if not pairs:
        return F.array().cast("array<string>")
    parts = [F.when(cond, name if isinstance(name, Column) else F.lit(name)) for cond, name in pairs]
    joined = F.concat_ws(LIST_SEPARATOR, *parts)
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, LIST_SEPARATOR))
