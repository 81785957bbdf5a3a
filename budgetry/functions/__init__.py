"""Column helpers and the month-by-month fold used by the balance models."""

from budgetry.functions.columns import (
    CARD_BUCKETS, CARD_GOOD_BANK, GOOD_BANK, LOAN_BUCKETS, PRODUCT_CLASSES,
    acc, arr_sum, at, days_in_month, div, file_name, is_lock_file, let,
    member_array, month_label, month_start, normalize_key, pivot_max, z,
)
from budgetry.functions.fold import fold_months

__all__ = [
    "CARD_BUCKETS", "CARD_GOOD_BANK", "GOOD_BANK", "LOAN_BUCKETS", "PRODUCT_CLASSES",
    "acc", "arr_sum", "at", "days_in_month", "div", "file_name", "is_lock_file", "let",
    "member_array", "month_label", "month_start", "normalize_key", "pivot_max", "z", "fold_months",
]
