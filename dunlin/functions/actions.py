"""Action codes of the shopping log.

Codes are compared exactly: ``' 2'``, ``'02'``, ``''`` and ``'9'`` are none of
the four actions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four action codes of the log, in code order: view (click), add to cart, purchase, follow.
ACTION_VIEW = "0"
ACTION_CART = "1"
ACTION_PURCHASE = "2"
ACTION_FOLLOW = "3"
VALID_ACTIONS = (ACTION_VIEW, ACTION_CART, ACTION_PURCHASE, ACTION_FOLLOW)


def is_action(code: str, column: str = "action") -> Column:
    """True where the stored code equals ``code`` exactly.

    A null code gives null, which filters and conditional counts treat as
    false; the plain comparison is pushed down to the Parquet scan.
    """
    return F.col(column) == F.lit(code)


def is_valid_action(column: str = "action") -> Column:
    """True where the stored code is one of the four actions (pushed down as ``In``)."""
    return F.col(column).isin(*VALID_ACTIONS)


def is_invalid_action(column: str = "action") -> Column:
    """True where the code is anything else, a null code included."""
    return ~F.coalesce(F.col(column).isin(*VALID_ACTIONS), F.lit(False))
