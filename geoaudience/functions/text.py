"""String cleaning, validation and classification as Column expressions.

Patterns match the *whole* string: each is wrapped in ``\\A(?:...)\\z`` because
``rlike`` searches, and ``^...$`` would still accept a trailing newline.  The
``d`` flag (UNIX lines) makes ``.`` stop only at ``\\n``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def full_match(s, pattern: str, ignore_case: bool = False) -> Column:
    """True when the whole of ``s`` matches ``pattern``; NULL for NULL input."""
    flags = "(?id)" if ignore_case else "(?d)"
    return _c(s).rlike(flags + r"\A(?:" + pattern + r")\z")


def normalize_address(raw) -> Column:
    """Canonical upper-case street address.

    In order: every run of white space becomes one space; ``#`` and the white
    space after it become ``UNIT ``; one period at the very end is dropped;
    spaces are trimmed; the text is upper-cased.  Because the period goes
    before the trim, ``'12 Main St. '`` keeps its period.
    """
    s = F.regexp_replace(_c(raw), r"\s+", " ")
    s = F.regexp_replace(s, r"#\s*", "UNIT ")
    s = F.regexp_replace(s, r"\.\z", "")
    return F.upper(F.trim(s))


# Address classes, tested in this order on the raw text, case-insensitively.
ADDRESS_CLASSES = [
    ("APARTMENT", r".*\b(APT|APARTMENT)\s*#?\d+.*"),
    ("SUITE", r".*\b(STE|SUITE)\s*#?\d+.*"),
    ("UNIT", r".*\b(UNIT)\s*#?[A-Z0-9]+.*"),
    ("PO_BOX", r".*\bPO\s*BOX\s*\d+.*"),
]
DEFAULT_ADDRESS_CLASS = "SINGLE_FAMILY"


def address_type(raw) -> Column:
    """First matching class of :data:`ADDRESS_CLASSES`, else ``SINGLE_FAMILY``."""
    raw = _c(raw)
    expr = None
    for label, pattern in ADDRESS_CLASSES:
        cond = full_match(raw, pattern, ignore_case=True)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_ADDRESS_CLASS))


def street_number(raw) -> Column:
    """Text before the first space (empty when the text starts with a space)."""
    return F.split_part(_c(raw), F.lit(" "), F.lit(1))


def strip_digits(s) -> Column:
    """``s`` without ASCII digits."""
    return F.translate(_c(s), "0123456789", "")


def is_digits(s, n: int) -> Column:
    """Exactly ``n`` ASCII digits and nothing else."""
    return full_match(s, "[0-9]{%d}" % n)


def trim_upper(s) -> Column:
    """Upper-case after trimming spaces (not tabs or newlines)."""
    return F.upper(F.trim(_c(s)))


def differs_blank_as_null(a, b) -> Column:
    """True when two strings differ, counting NULL and '' as equal."""
    return F.coalesce(_c(a), F.lit("")) != F.coalesce(_c(b), F.lit(""))


def greatest_strict(a, b) -> Column:
    """The later/larger of two values, NULL when either is NULL."""
    a, b = _c(a), _c(b)
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b))
