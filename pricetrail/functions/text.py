"""String functions whose warehouse semantics differ from Spark's or are easy to get wrong.

Lengths and positions count code points, and null input returns null. Spark's `concat`, `length`,
`replace` and `instr` already behave that way and are used directly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, split_part, substr

from pricetrail.functions.columns import ColumnOrName


def right(text: ColumnOrName, count: int) -> Column:
    """Return the last `count` characters, or all but the first `-count` if it is negative."""
    if count < 0:
        return substr(text, lit(1 - count))
    return F.right(text, lit(count))


def piece(text: ColumnOrName, delimiter: str, index: int) -> Column:
    """Split on `delimiter` and return part `index` (1 is first, -1 last), or '' if out of range."""
    if index == 0:
        raise ValueError("pieces are numbered from 1, or from -1 at the end")
    return split_part(text, lit(delimiter), lit(index))
