"""Helpers for adding columns to a DataFrame without temporary column name collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is used per array element."""
    return transform(array(value), func)[0]


def unused_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that is not a prefix of any column in ``rows``."""
    name = "_work_"
    while any(column.lower().startswith(name) for column in rows.columns):
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting columns with the same names."""
    temp_col = unused_column_name(rows)
    struct_df = rows.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def look_up(
    rows: DataFrame, table: DataFrame, how: str, **keys: Column | str
) -> DataFrame:
    """Join ``rows`` to a lookup table using null-safe equality.

    ``keys`` maps each join key in ``table`` to a column name or expression on ``rows``. The
    table's non-key columns overwrite columns with the same names.

    Skewed keys are safe here. A null-safe join never inherits a partitioning from the aggregation
    that produced the table, nor propagates one downstream, so adaptive query execution can split
    a key's rows across multiple tasks.
    """
    prefix = unused_column_name(rows)
    left_aliases = {name: f"{prefix}own_{name}" for name in keys}
    right_aliases = {name: f"{prefix}found_{name}" for name in table.columns}
    key_cols = {
        left_aliases[name]: col(key) if isinstance(key, str) else key
        for name, key in keys.items()
    }
    conditions = [
        col(left_aliases[name]).eqNullSafe(col(right_aliases[name])) for name in keys
    ]
    joined = rows.withColumns(key_cols).join(
        table.toDF(*right_aliases.values()), conditions, how
    )
    if how not in ("semi", "anti"):
        value_cols = {
            name: col(alias)
            for name, alias in right_aliases.items()
            if name not in keys
        }
        joined = joined.withColumns(value_cols)
    return joined.drop(*left_aliases.values(), *right_aliases.values())
