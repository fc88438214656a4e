"""Column expressions shared by the staging, ingredient and report operators.

Every helper returns a ``Column`` built from Spark's own functions, so it stays
inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of brands, names and recipe ingredient tags:
# U+0020, U+00A0, U+1680, U+2000-U+200A, U+202F, U+205F and U+3000 (the Unicode
# space separators). Tabs and other control characters are kept.
TRIM_CHARACTERS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# Lower-casing follows the Unicode rules except for two capitals: dotted
# capital I becomes a plain "i" (not "i" plus a combining dot), and capital
# sigma always becomes "σ", never the word-final "ς".
LOWER_CASE_EXCEPTIONS = {"\u0130": "i", "\u03a3": "\u03c3"}

# The English tag prefix that ingredient normalization deletes.
ENGLISH_PREFIX = "en:"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip Unicode space separators from both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(TRIM_CHARACTERS))


def lower_text(c: Column | str) -> Column:
    """Lower-case with the two fixed exceptions of ``LOWER_CASE_EXCEPTIONS``."""
    source = "".join(LOWER_CASE_EXCEPTIONS)
    target = "".join(LOWER_CASE_EXCEPTIONS.values())
    return F.lower(F.translate(_col(c), source, target))


def normalize_text(c: Column | str) -> Column:
    """Trim, then lower-case: the normal form of brands and product names.

    Inner spaces, accents and punctuation are left as they are, so a
    comma-separated brand list stays one string.
    """
    return lower_text(trim_spaces(c))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or empty after ``trim_spaces``."""
    return F.coalesce(trim_spaces(c), F.lit("")) == F.lit("")


def delete_all(c: Column | str, text: str) -> Column:
    """Delete every occurrence of ``text``, wherever it stands in the value."""
    return F.replace(_col(c), F.lit(text), F.lit(""))


def rounded_percentage(part: Column | str, total: Column | str) -> Column:
    """``100 * part / total`` in doubles, rounded half away from zero to 2 places.

    The rounding scales by 100 and rounds to a whole number, which gives the
    same answer as rounding the exact binary value (201 of 20,000 is 1.0, not
    1.01). An empty total gives NULL instead of an error.
    """
    pct = F.try_divide(F.lit(100.0) * _col(part), _col(total))
    return F.round(pct * F.lit(100.0), 0) / F.lit(100.0)
