"""Column expressions shared by the checks, admission rules and reports."""

from aforo.functions.columns import (
    clean_rating,
    exact_ratio_key,
    fold_name,
    is_valid_email,
    is_valid_phone,
    normalize_type,
    positive_fee,
    round_ratio_half_up,
    start_seconds,
)

__all__ = [
    "clean_rating",
    "exact_ratio_key",
    "fold_name",
    "is_valid_email",
    "is_valid_phone",
    "normalize_type",
    "positive_fee",
    "round_ratio_half_up",
    "start_seconds",
]
