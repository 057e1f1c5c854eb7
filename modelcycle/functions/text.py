"""Parsing of typed text fields without Python UDFs.

Spark's casts are more lenient than form validation needs (``'1200d'`` casts
to 1200.0 and ``'nan'`` to NaN), so each parser first checks the text against
a pattern and only then casts with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction: "1200", "-5", "12.5".
PLAIN_DECIMAL = r"^[+-]?[0-9]+([.][0-9]+)?$"
# A float as a form sends it: decimal or exponent form, "1e3", ".5", "2.".
FLOAT_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# An integer: optional sign and digits only ("2.0" and "two" fail).
INT_TEXT = r"^[+-]?[0-9]+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, tabs included.

    ``trim`` removes spaces only, which leaves padded tab-separated names apart.
    """
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def strip_spaces(c) -> Column:
    """Remove leading and trailing space characters only."""
    return F.trim(col_of(c))


def parse_plain_decimal(c) -> Column:
    """A double when the text is a plain decimal number, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def parse_float_text(c) -> Column:
    """A double for decimal or exponent text after trimming spaces, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(FLOAT_TEXT), t.try_cast("double"))


def parse_int_text(c) -> Column:
    """An int for optionally signed digits after trimming spaces, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def leading_int(c) -> Column:
    """The integer before the first space: ``'2 BHK'`` gives 2, ``'4BHK'`` NULL."""
    tok = F.substring_index(col_of(c), " ", 1)
    return F.when(tok.rlike(INT_TEXT), tok.try_cast("int"))


def range_midpoint(c) -> Column:
    """Built-up area from a listing's text.

    Exactly two ``-``-separated plain numbers (spaces around them allowed)
    give their mean; otherwise a plain number gives itself; anything else
    (units, ``'1-'``, three-part ranges, ``'nan'``) gives NULL.
    """
    c = col_of(c)
    parts = F.split(c, "-")
    lo = parse_plain_decimal(F.trim(parts.getItem(0)))
    hi = parse_plain_decimal(F.trim(parts.getItem(1)))
    two = (F.size(parts) == 2) & lo.isNotNull() & hi.isNotNull()
    return F.when(two, (lo + hi) / 2).otherwise(parse_plain_decimal(F.trim(c)))
