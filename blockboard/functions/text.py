"""Text helpers for builder keys and registry descriptions.

Keys and descriptions are compared as exact text everywhere: case, white space
and Unicode code points count.  Only the audit helpers below fold or trim, and
only to *report* a spelling, never to merge keys silently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A canonical builder key: "0x" and 96 lower-case hex digits, nothing else.
# \A and \z anchor the whole text; "$" would also accept a trailing newline.
CANONICAL_KEY = r"\A0x[0-9a-f]{96}\z"


def short_key(key: Column, head: int = 8, tail: int = 6) -> Column:
    """First ``head`` characters, ``..``, last ``tail`` characters.

    Counted in code points; a short key overlaps itself (``abc`` gives
    ``abc..abc``), and a NULL key gives NULL.
    """
    return F.concat(F.left(key, F.lit(head)), F.lit(".."), F.right(key, F.lit(tail)))


def org_label(alias: Column, description: Column, key: Column) -> Column:
    """The organisation label of a registry row.

    The alias mapped from the exact description, else the description unless
    it is the empty string (white space only is kept), else the shortened key.
    """
    return F.coalesce(alias, F.nullif(description, F.lit("")), short_key(key))


def is_canonical_key(key: Column) -> Column:
    """True for ``0x`` plus exactly 96 lower-case hex digits; NULL for NULL."""
    return key.rlike(CANONICAL_KEY)


def strip_space(text: Column) -> Column:
    """Text without leading and trailing white space, newlines included."""
    return F.regexp_replace(text, r"\A\s+|\s+\z", "")


def repaired_key(key: Column) -> Column:
    """The canonical key a stored spelling repairs to, else NULL.

    Repair removes surrounding white space and lower-cases; a ``0X`` prefix
    becomes ``0x`` by the same lower-casing.
    """
    fixed = F.lower(strip_space(key))
    return F.when(is_canonical_key(fixed), fixed)


def folded_label(text: Column) -> Column:
    """Text trimmed, inner white-space runs made one space, and lower-cased.

    Used to find descriptions that miss an alias only by case or spacing.
    Lookalike characters are not folded.
    """
    return F.lower(strip_space(F.regexp_replace(text, r"\s+", " ")))
