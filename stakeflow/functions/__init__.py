"""Column expressions built only from Spark's own functions (all JVM-side)."""

from stakeflow.functions.dates import month_end, quarter_end, quarter_index, previous_quarter_end, next_quarter_end, as_date
from stakeflow.functions.numeric import nan_to_null, safe_divide, usable_positive

__all__ = [
    "as_date", "month_end", "quarter_end", "quarter_index", "previous_quarter_end", "next_quarter_end",
    "nan_to_null", "safe_divide", "usable_positive",
]
