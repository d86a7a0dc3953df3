"""Lenient parsing of numeric strings, and numeric functions that Spark does not provide."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a decimal number with optional sign, exponent and surrounding whitespace. Spark's cast
# also accepts '1d', '1f', '0x1p3', 'NaN' and 'Infinity'.
_DECIMAL_PATTERN = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"

# Above this value, a double cannot represent every integer exactly.
_MAX_EXACT_DOUBLE_INT = 2**53


def parse_double_or_null(column: str) -> Column:
    """Parse a string column as a double, returning null unless it is a finite decimal number."""
    double_sql = f"try_cast(`{column}` AS double)"
    return F.expr(f"""CASE WHEN `{column}` RLIKE r'{_DECIMAL_PATTERN}'
                  AND abs({double_sql}) <= {sys.float_info.max}
                 THEN {double_sql} END""")


def parse_count_or_zero(column: str) -> Column:
    """Parse a string column as a bigint, truncating toward zero; 0 if invalid or out of range."""
    double_sql = f"try_cast(`{column}` AS double)"
    return F.expr(f"""coalesce(
              CASE WHEN NOT `{column}` RLIKE r'{_DECIMAL_PATTERN}' THEN NULL
                   WHEN abs({double_sql}) < {_MAX_EXACT_DOUBLE_INT} THEN try_cast({double_sql} AS bigint)
                   ELSE try_cast(try_cast(`{column}` AS decimal(38, 18)) AS bigint) END,
              0L)""")


def array_median(values: Column | str) -> Column:
    """Return the median of an array's non-null values, or null if there are none."""
    sorted_values = F.sort_array(F.array_compact(values))
    size = F.size(sorted_values)
    lower = F.get(sorted_values, F.shiftright(size - 1, 1))
    upper = F.get(sorted_values, F.shiftright(size, 1))
    return (lower + upper) / 2
