"""Conform source columns to their declared names and types using lossless casts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from farehouse.functions.text import quoted
from farehouse.functions.times import as_wall_clock


class LossyCastError(ValueError):
    """Some values in ``columns`` can't be cast losslessly to their declared types."""

    def __init__(self, columns: list[str]) -> None:
        super().__init__(f"values of {', '.join(columns)} don't fit the declared type")
        self.columns = columns


def cast_to_declared_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns in ``schema``, matched case-insensitively. Other columns pass through.

    For example, 2, 2.0 and "2" all cast to the same integer, while 2.5 and "n/a" raise
    ``LossyCastError``. The data is scanned for this check only if a column's type differs.
    """
    target_fields = {field.name.lower(): field for field in schema}
    select_exprs, checks = [], []
    for field in df.schema:
        name, target = quoted(field.name), target_fields.get(field.name.lower(), field)
        expr = name
        if field.dataType != target.dataType:
            expr = _lossless_cast(name, field.dataType, target.dataType)
            checks.append(
                f"any({name} IS NOT NULL AND {expr} IS NULL) AS {quoted(target.name)}"
            )
        select_exprs.append(f"{expr} AS {quoted(target.name)}")
    lossy_by_column = df.selectExpr(*checks).first().asDict() if checks else {}
    if any(lossy_by_column.values()):
        raise LossyCastError(
            [name for name, is_lossy in lossy_by_column.items() if is_lossy]
        )
    return df.selectExpr(*select_exprs)


def _lossless_cast(expr: str, source_type: DataType, target_type: DataType) -> str:
    """Build a SQL cast to ``target_type`` that yields null if the value can't be preserved."""
    cast = f"try_cast({expr} AS {target_type.simpleString()})"
    match source_type, target_type:
        case NumericType(), NumericType():
            return f"if(try_cast({cast} AS {source_type.simpleString()}) = {expr}, {cast}, NULL)"
        case StringType(), IntegralType():
            stripped_expr = rf"regexp_replace({expr}, r'\.0*\s*\z', '')"
            return f"try_cast({stripped_expr} AS {target_type.simpleString()})"
        case TimestampType(), TimestampNTZType():
            return as_wall_clock(expr)
        case (StringType(), _) | (NumericType() | BooleanType(), StringType()):
            return cast
        case DateType(), TimestampNTZType():
            return cast
    return f"CAST(NULL AS {target_type.simpleString()})"
