"""Column functions for names, emails, phones and labels.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The silver layer's email check: local part, one '@', a dotted domain and a
# top-level domain of at least two ASCII letters.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+\-]+@[a-zA-Z0-9.\-]+\.[a-zA-Z]{2,}$"

# A 'd' followed by a straight, right or left single quote, as in "d'souza";
# the repair removes both characters.
D_APOSTROPHE_PATTERN = "d['’‘]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_email(c, drop_pattern: str = D_APOSTROPHE_PATTERN) -> Column:
    """Lower-case, trim, remove inner spaces, then remove ``drop_pattern``."""
    cleaned = F.regexp_replace(F.trim(F.lower(_col(c))), " ", "")
    return F.regexp_replace(cleaned, drop_pattern, "")


def is_valid_email(c) -> Column:
    """True when the value matches :data:`EMAIL_PATTERN`; null for null."""
    return _col(c).rlike(EMAIL_PATTERN)


def phone_text(c) -> Column:
    """A numeric phone as decimal text (no sign handling needed for ids)."""
    return _col(c).cast("string")


def format_phone(c, country: str = "91", digits: int = 10) -> Column:
    """``+91-`` plus the last ten digits for a 12-character value starting
    with the country code; any other value is returned as text unchanged."""
    text = phone_text(c)
    width = len(country) + digits
    return F.when(
        (F.length(text) == width) & text.startswith(country),
        F.concat(F.lit(f"+{country}-"), F.substring(text, len(country) + 1, digits)),
    ).otherwise(text)


def blank_to_null(c) -> Column:
    """Null when the text is null or only white space."""
    col = _col(c)
    return F.when(F.trim(col) == "", F.lit(None)).otherwise(col)


def is_blank(c) -> Column:
    """True for null or white-space-only text (never null itself)."""
    col = _col(c)
    return col.isNull() | (F.trim(col) == "")


def full_name(first, last) -> Column:
    """Trimmed first and last name joined by one space; a null part is skipped."""
    return F.concat_ws(" ", F.trim(_col(first)), F.trim(_col(last)))


def normalize_label(c) -> Column:
    """Canonical category or channel text: trimmed and upper-cased."""
    return F.upper(F.trim(_col(c)))


def sha256_hex(*parts) -> Column:
    """Lower-case SHA-256 hex of the given text columns concatenated."""
    return F.sha2(F.concat(*[_col(p) for p in parts]), 256)


def mask_all_but_last(c, keep: int = 4, mask_char: str = "X") -> Column:
    """Replace every character but the last ``keep`` with ``mask_char``."""
    text = _col(c)
    head = F.greatest(F.length(text) - F.lit(keep), F.lit(0))
    return F.concat(F.repeat(F.lit(mask_char), head), F.right(text, F.lit(keep)))
