"""Text cleansing and classification expressions.

All expressions are native Spark functions, so they stay inside whole-stage code
generation and run on executors; no Python is evaluated per row.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.split() understands it: Unicode separators (Zs, Zl, Zp),
# the ASCII controls TAB..CR and FS..US, and NEL. Spark's trim() only removes U+0020.
WHITESPACE_CLASS = r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]"

# Client-field values that mean "no client" (compared lower-cased, after cleaning).
EMPTY_CLIENT_TOKENS = ("no definido", "nan")

# Flag values that mean "yes" (compared after stripping and upper-casing).
YES_TOKENS = ("SI",)



def _accented_letters() -> dict[str, str]:
    """Letters with diacritics below U+2000 and their base letters, by Unicode's own decompositions."""
    pairs = ((chr(i), [c for c in unicodedata.normalize("NFD", chr(i)) if not unicodedata.combining(c)])
             for i in range(0xC0, 0x2000))
    return {letter: base[0] for letter, base in pairs if len(base) == 1 and base[0] != letter}


ACCENTED = _accented_letters()
# Diacritics that stand as characters of their own.
COMBINING = "".join(chr(i) for i in range(0x300, 0x370))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Strip outer whitespace and collapse every inner whitespace run to one space.

    Null stays null; an all-blank value becomes ''. Idempotent.
    """
    collapsed = F.regexp_replace(_col(c), WHITESPACE_CLASS + "+", " ")
    # After collapsing, the only whitespace left at either end is one plain space.
    return F.trim(collapsed)


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing whitespace only; inner spacing is kept."""
    ws = WHITESPACE_CLASS
    return F.regexp_replace(_col(c), f"^{ws}+|{ws}+$", "")


def clean_tax_id(c: Column | str) -> Column:
    """Tax ID as text: hyphens and spaces removed, then stripped; null becomes ''.

    Dots and any other characters stay, and no checksum is applied.
    """
    return F.coalesce(strip_text(F.translate(_col(c), "- ", "")), F.lit(""))


def is_placeholder_id(c: Column | str) -> Column:
    """True when a cleaned tax ID is all ASCII digits with a value below 100.

    Written as a pattern rather than a numeric cast, so very long digit strings
    cannot overflow. Blank and non-numeric values are false, never null.
    """
    return F.coalesce(_col(c).rlike(r"^0*[0-9]{1,2}$"), F.lit(False))


def classify_client(c: Column | str) -> Column:
    """Kind of a cleaned client field: 'VACIO', 'CUIT' (10-11 digits) or 'NOMBRE'."""
    v = _col(c)
    empty = v.isNull() | (v == "") | F.lower(v).isin(*EMPTY_CLIENT_TOKENS)
    return (
        F.when(empty, F.lit("VACIO"))
        .when(v.rlike(r"^[0-9]{10,11}$"), F.lit("CUIT"))
        .otherwise(F.lit("NOMBRE"))
    )


def parse_yes_no(c: Column | str) -> Column:
    """True only when the stripped, upper-cased flag is exactly 'SI'; else false."""
    return F.coalesce(F.upper(strip_text(c)).isin(*YES_TOKENS), F.lit(False))


def match_key(c: Column | str, fold: bool = False) -> Column:
    """Stripped, upper-cased join key; optionally with accents folded."""
    key = F.upper(strip_text(c))
    return fold_accents(key) if fold else key


def fold_accents(c: Column | str) -> Column:
    """Remove the diacritics of every letter (ñ -> n, ž -> z), however they are encoded."""
    # Characters without a counterpart are deleted.
    return F.translate(_col(c), "".join(ACCENTED) + COMBINING, "".join(ACCENTED.values()))


def email_username(c: Column | str) -> Column:
    """Lower-cased text before the first '@' of a stripped e-mail address."""
    return F.lower(F.substring_index(strip_text(c), "@", 1))
