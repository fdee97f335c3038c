"""Column expressions that use only Spark built-ins, so evaluation stays in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return F.col(value) if isinstance(value, str) else value
