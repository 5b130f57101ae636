"""Column expressions shared by the reports. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, one space, last name, kept as stored; null if either part is null.

    ``concat`` (not ``concat_ws``) so that a missing part gives null rather than
    a name with a dangling space.
    """
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def gross_value(quantity: str = "quantity", price: str = "list_price") -> Column:
    """Line value before discount: ``quantity * list_price`` as ``decimal(21,2)``."""
    return F.col(quantity) * F.col(price)


def net_value(quantity: str = "quantity", price: str = "list_price", discount: str = "discount") -> Column:
    """Line value after discount, unrounded: ``decimal(27,4)``; null if any factor is null."""
    return gross_value(quantity, price) * (F.lit(1) - F.col(discount))


def customer_address() -> Column:
    """The postal address as a struct, with ``street`` renamed ``street_address``.

    The struct itself is never null, though its fields may be.
    """
    return F.struct(
        F.col("street").alias("street_address"),
        F.col("city"),
        F.col("state"),
        F.col("zip_code"),
    )


def money_sum(c: Column, scale: int) -> Column:
    """Sum of a decimal expression published as ``decimal(38, scale)``; null over no values."""
    return F.sum(c).cast(f"decimal(38,{scale})")


def int_sum(c: Column | str) -> Column:
    return F.sum(c).cast("bigint")


def as_java_double_text(c: Column) -> Column:
    """A number as Java prints a double (``12.0``, ``1.2345E7``); null prints ``0.0``."""
    return F.coalesce(c.cast("double"), F.lit(0.0)).cast("string")


def exact_text(c: Column) -> Column:
    """A number printed exactly in plain decimal notation (integers without a point)."""
    return c.cast("string")
