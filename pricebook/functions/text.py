"""Text cleaning as Column expressions (JVM side, whole-stage codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as str.strip() sees it: the White_Space property plus the
# four information separators U+001C..U+001F.
_WS = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"


def strip_unicode_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes U+0020)."""
    return F.regexp_replace(col, rf"^{_WS}+|{_WS}+\z", "")


def slugify(col: Column) -> Column:
    """URL slug of a drug name.

    In order: strip outer Unicode white space; turn each U+0020 space and '/' into
    '-'; delete '(' and ')'; collapse runs of '-' into one; drop one trailing '-'.
    Case, accents, '&', '.', inner no-break spaces and a leading '-' survive.
    """
    s = strip_unicode_space(col)
    s = F.translate(s, " /()", "--")
    s = F.regexp_replace(s, "-+", "-")
    return F.regexp_replace(s, r"-\z", "")


def strip_html_tags(col: Column) -> Column:
    """Delete every '<', one or more non-'>' characters (line breaks too), '>'.

    Entities and script text stay and no space is inserted; null stays null.
    """
    return F.regexp_replace(col, "<[^>]+>", "")


def lower_unicode(col: Column) -> Column:
    """Unicode lower-casing used for case-insensitive key matching."""
    return F.lower(col)


def last_key_ignore_case(map_col: str, key_col: str) -> Column:
    """Key of ``map_col`` equal to ``key_col`` ignoring case; the last in map order wins.

    Maps parsed from JSON keep the text order of their keys (and repeated keys),
    so "last" is the last colliding key in the document. Null when none matches.
    """
    return F.expr(
        f"try_element_at(transform(filter(map_keys({map_col}), "
        f"k -> lower(k) = lower({key_col})), k -> k), -1)"
    )
