"""Models that identify data in need of repair. They share the reports' calling convention."""

from wavelift.models.account_type import infer_account_type
from wavelift.models.duplicates import match_duplicate_customers
from wavelift.models.rejection import predict_load_rejection

__all__ = [
    "infer_account_type",
    "match_duplicate_customers",
    "predict_load_rejection",
]
