"""Column expressions shared by the operators: key normalisation, validity, split buckets."""

from affinity.functions.keys import (
    blank_user,
    invalid_reason,
    is_valid,
    norm_item,
    norm_user,
    split_bucket,
    utc_date,
)

__all__ = [
    "blank_user", "invalid_reason", "is_valid", "norm_item", "norm_user", "split_bucket", "utc_date",
]
