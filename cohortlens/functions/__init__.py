"""Column expressions shared by the reports. All are built-in Spark expressions (no UDFs)."""

from cohortlens.functions.numeric import page_count, relative_change, round_one, safe_rate
from cohortlens.functions.text import (
    code_label,
    fold,
    fold_literal,
    like_any,
    normalize_label,
    preferred_phone,
    search_pattern,
)
from cohortlens.functions.time import (
    days_between,
    elapsed_hours,
    iso_year_week,
    month_start,
    no_date,
)

__all__ = [
    "code_label", "days_between", "elapsed_hours", "fold", "fold_literal", "iso_year_week",
    "like_any", "month_start", "no_date", "normalize_label", "page_count", "preferred_phone",
    "relative_change", "round_one", "safe_rate", "search_pattern",
]
