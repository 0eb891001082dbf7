"""Logical-decoding text rows (``lsn``, ``xid``, ``data``) as columns.

A change row reads ``table <schema>.<table>: <OP>: name[type]:value ...``;
values are single-quoted text with ``''`` for a quote, the bare word
``null``, or a bare number or boolean.  Transaction markers read
``BEGIN <xid>`` and ``COMMIT <xid>``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

OPERATION_PATTERN = r"^table [^.:\s]+\.[^:\s]+: (INSERT|UPDATE|DELETE):"

# Timestamps written by the decoder: offset as +hh, +hhmm or +hh:mm, with or
# without fractional seconds.
WAL_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ssX", "yyyy-MM-dd HH:mm:ssXXX",
                    "yyyy-MM-dd HH:mm:ss.SSSSSSX", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_transaction_marker(data="data") -> Column:
    d = _col(data)
    return d.startswith("BEGIN") | d.startswith("COMMIT")


def operation(data="data") -> Column:
    """INSERT, UPDATE or DELETE; null when the row is not a change row."""
    op = F.regexp_extract(_col(data), OPERATION_PATTERN, 1)
    return F.when(op != "", op)


def raw_field(data, name: str) -> Column:
    """The raw value token of field ``name`` (any type name), else null."""
    pattern = r"(?:^|\s)" + re.escape(name) + r"\[[^\]]*\]:('[^']*+(?:''[^']*+)*+'|[^\s']+)"
    d = _col(data)
    return F.when(d.rlike(pattern), F.regexp_extract(d, pattern, 1))


def field_text(data, name: str) -> Column:
    """Field value as text: quotes removed and ``''`` read as one quote;
    ``null`` and an absent field give null; bare numbers stay as written."""
    raw = raw_field(data, name)
    quoted = raw.startswith("'")
    inner = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), "''", "'")
    return F.when(quoted, inner).when(raw == "null", F.lit(None)).otherwise(raw)


def field_timestamp(data, name: str) -> Column:
    text = field_text(data, name)
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in WAL_TIME_FORMATS])


# One field: name, any bracketed type name, then a quoted value ('' inside
# for a quote) or a bare token.  Group 1 is the name, group 2 the raw value.
# The quantifiers never give back, so that long values need no deep stack.
FIELD_PATTERN = r"(?:^|\s)(\w+)\[[^\]]*\]:('[^']*+(?:''[^']*+)*+'|[^\s']+)"


def field_arrays(data="data") -> tuple[Column, Column]:
    """All field names and raw values of a change row, in two regex passes
    (instead of one pass per wanted field)."""
    d = _col(data)
    return F.regexp_extract_all(d, F.lit(FIELD_PATTERN), 1), F.regexp_extract_all(d, F.lit(FIELD_PATTERN), 2)


def raw_from_arrays(names: Column, values: Column, name: str) -> Column:
    """Raw value of the first field called ``name``, else null."""
    pos = F.array_position(names, name)
    return F.when(pos > 0, F.try_element_at(values, pos.cast("int")))


def unquote(raw: Column) -> Column:
    """Quoted text without its quotes and with '' read as one quote; the
    bare word null is null; other bare tokens stay as written."""
    inner = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), "''", "'")
    return F.when(raw.startswith("'"), inner).when(raw == "null", F.lit(None)).otherwise(raw)


def to_wal_timestamp(text: Column) -> Column:
    """Decoder timestamp text: the offset is first widened to ``+hh:mm``
    so one pattern with optional fractional seconds reads every form."""
    widened = F.regexp_replace(text, r"([+-][0-9]{2})$", "$1:00")
    widened = F.regexp_replace(widened, r"([+-][0-9]{2})([0-9]{2})$", "$1:$2")
    return F.try_to_timestamp(widened, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"))


def lsn_parts(lsn="lsn") -> tuple[Column, Column]:
    """High and low 32-bit halves of ``hi/lo`` hex text as longs; ordering
    by (high, low) is ordering by ``high * 2^32 + low``."""
    parts = F.split(_col(lsn), "/")
    hi = F.conv(parts.getItem(0), 16, 10).cast("long")
    lo = F.conv(parts.getItem(1), 16, 10).cast("long")
    return hi, lo


def lsn_number(lsn="lsn") -> Column:
    """``high * 2^32 + low`` as decimal(20,0) (exceeds a signed long)."""
    hi, lo = lsn_parts(lsn)
    return hi.cast("decimal(20,0)") * F.lit(4294967296).cast("decimal(20,0)") + lo.cast("decimal(20,0)")
