"""Normalization of manually entered codes. Only ASCII letters and the space character are affected."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import expr

_ASCII_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def _ascii_upper(sql_expr: str) -> Column:
    return expr(
        f"translate({sql_expr}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    )


def collation_key(column: str) -> Column:
    """Uppercase a code and trim trailing spaces to emulate a case-insensitive, space-padded collation."""
    return _ascii_upper(f"rtrim({column})")


def loose_literal(code: str) -> str:
    """Apply the same normalization as `collation_key` to a Python string."""
    return code.rstrip(" ").translate(_ASCII_UPPER)


def normalize_code(column: str) -> Column:
    """Uppercase a code and trim leading and trailing spaces."""
    return _ascii_upper(f"trim({column})")
