"""Text clean-up and validation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.parsing import strip_outer_space

# Shape of a usable email address: text, '@', text holding a dot with text on
# both sides, and no second '@'.
EMAIL_SHAPE = r"^[^@]+@[^@]+\.[^@]+$"

# Zero-width cut in front of every letter that follows a non-letter, so each
# piece starts a new run of letters.
LETTER_RUN_START = r"(?<=\P{L})(?=\p{L})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case_letter_runs(c: str | Column) -> Column:
    """Title-case every maximal run of letters; other characters stay.

    ``non-fiction o'neil 3d`` becomes ``Non-Fiction O'Neil 3D``. The text is
    cut in front of each run, ``initcap`` handles each piece (it title-cases
    the first letter and lower-cases the rest), and the pieces are joined.
    """
    pieces = F.split(_col(c), LETTER_RUN_START)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def normalize_product_name(c: str | Column) -> Column:
    """Strip outer white space, then title-case runs of letters."""
    return title_case_letter_runs(strip_outer_space(c))


def is_valid_email(c: str | Column) -> Column:
    """True when the email has the text@text.text shape; null is invalid."""
    return F.coalesce(_col(c).rlike(EMAIL_SHAPE), F.lit(False))


def normalize_status(c: str | Column) -> Column:
    """Status text trimmed of outer white space and upper-cased."""
    return F.upper(strip_outer_space(c))
