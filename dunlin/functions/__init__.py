"""Column expressions shared by the operators; all are built-in Spark SQL."""

from dunlin.functions.actions import (ACTION_CART, ACTION_FOLLOW, ACTION_PURCHASE,
                                      ACTION_VIEW, VALID_ACTIONS, is_action, is_invalid_action,
                                      is_valid_action)
from dunlin.functions.hashing import unit_hash
from dunlin.functions.numeric import int32_running_sum, ratio
from dunlin.functions.time import utc_date, utc_hour_start, utc_micros

__all__ = [
    "ACTION_VIEW", "ACTION_CART", "ACTION_PURCHASE", "ACTION_FOLLOW", "VALID_ACTIONS",
    "is_action", "is_invalid_action", "is_valid_action", "unit_hash", "int32_running_sum", "ratio",
     "utc_date", "utc_hour_start", "utc_micros",
]
