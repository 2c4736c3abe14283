"""Quantity expressions and derived measures. Arithmetic is exact, so results do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, negative, when

QUANTITY = "decimal(18,4)"
QUANTITY_TOTAL = "decimal(28,4)"
OUTPUT_TOTAL = "decimal(38,10)"


def negate_quantity(qty: Column | str) -> Column:
    """Negate a quantity to represent an outbound stock movement."""
    return negative(qty)


def weight_quantity(qty: Column, coefficient: Column) -> Column:
    """Multiply a quantity by its cost coefficient. A null coefficient yields null, so missing data stays visible."""
    return qty * coefficient


def quantity_if_good(qty: Column, ng_flag: Column, good_flag: str) -> Column:
    """Return the quantity for good-stock zones, or 0 for reject, unflagged or unknown zones."""
    return when(ng_flag == good_flag, qty).otherwise(0)


def sum_quantity(qty_expr: str) -> Column:
    """Sum a quantity given as a SQL expression. Return null if there are no non-null values."""
    return expr(f"CAST(sum({qty_expr}) AS {QUANTITY_TOTAL})")


def sum_quantity_or_zero(qty_expr: str, predicate: str = "true") -> Column:
    """Sum a quantity over rows matching a SQL predicate. Return 0 if there are no non-null values."""
    return expr(
        f"CAST(coalesce(sum(CASE WHEN {predicate} THEN {qty_expr} END), 0) AS {QUANTITY_TOTAL})"
    )


def share(numerator: str, denominator: str) -> Column:
    """Return the ratio of two SQL expressions as a double, or null if the denominator is not positive."""
    return expr(
        f"CASE WHEN ({denominator}) > 0 THEN double({numerator}) / double({denominator}) END"
    )
