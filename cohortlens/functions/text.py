"""Text expressions: accent and case folding, LIKE matching, labels and phones."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented capitals and the letters they fold to (Portuguese and Spanish accents).
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUCN"


def fold(c: Column | str) -> Column:
    """Case-, accent- and trailing-space-insensitive form of free text.

    Upper-cases, removes trailing spaces and strips the accents of ``ACCENTED``. Free text is
    matched and grouped on this form, the way the source database's collation compares it.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(F.upper(F.rtrim(col)), ACCENTED, UNACCENTED)


def fold_literal(text: str) -> str:
    """Python twin of :func:`fold` for parameters, so the folded value is a plain literal."""
    return text.rstrip(" ").upper().translate(str.maketrans(ACCENTED, UNACCENTED))


def like_any(c: Column, patterns: Iterable[str]) -> Column:
    """True when ``c`` matches at least one LIKE pattern."""
    cond = F.lit(False)
    for p in patterns:
        cond = cond | c.like(p)
    return cond


def search_pattern(search: str) -> str:
    """LIKE pattern for a name search: folded text anywhere in the name.

    ``%`` and ``_`` typed by the user stay wildcards; a backslash is matched literally.
    """
    return "%" + fold_literal(search).replace("\\", "\\\\") + "%"


def normalize_label(c: Column | str) -> Column:
    """Upper-case with surrounding spaces removed (neighbourhood labels)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


def code_label(c: Column | str, labels: Mapping[str, str]) -> Column:
    """Display label of a code; codes without a label pass through unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, col), col)


def _filled(c: Column) -> Column:
    return F.when(c.isNotNull() & (c != F.lit("")), c)


def preferred_phone(mobile: Column | str, phone: Column | str) -> Column:
    """Mobile number if present, else the landline if present, else an empty string."""
    m = F.col(mobile) if isinstance(mobile, str) else mobile
    p = F.col(phone) if isinstance(phone, str) else phone
    return F.coalesce(_filled(m), _filled(p), F.lit(""))
