"""Expected units per store and category, for ordering stock."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions.columns import int_sum
from spokeline.model import Tables
from spokeline.operators.lines import lines_of
from spokeline.operators.stored import store

MONTHS_AHEAD = 6
SEASONS = 3  # years that show how sales differ by calendar month


def monthly_units(t: Tables) -> DataFrame:
    """``(store_id, category_id, month, units)`` over all lines with an order and a product."""
    orders = t.store_orders.select("order_id", "store_id", F.trunc("order_date", "month").alias("month"))
    lines = lines_of(orders, t.order_items.select("order_id", "item_id", "product_id", "quantity", "loaded_at"))
    lines = lines.join(t.products.select("product_id", "category_id"), "product_id")
    return lines.groupBy("store_id", "category_id", "month").agg(int_sum("quantity").alias("units"))


def month_factors(sold: dict[int, int], ahead: int = MONTHS_AHEAD) -> list[float]:
    """For each month ahead, the chain's expected units as a multiple of its last year's monthly mean.

    ``sold`` maps a month's age, 1 for the latest, to the chain's units. The factor is the year's growth,
    carried on from the middle of the last year, times the calendar month's usual part of a year.
    """
    years = [[max(sold.get(12 * y + age, 0), 0) for age in range(12, 0, -1)] for y in range(SEASONS)]
    growth = sum(years[0]) / sum(years[1]) if sum(years[0]) and sum(years[1]) else 1.0
    growth = min(max(growth, 0.5), 2.0)
    factors = []
    for step in range(ahead):
        parts = [12 * year[step % 12] / sum(year) for year in years if sum(year)]
        season = sum(parts) / len(parts) if parts else 1.0
        factors.append(season * growth ** ((step + 6.5) / 12))
    return factors


def store_demand_forecast(t: Tables, first: _dt.date) -> DataFrame:
    """Units expected in ``first`` and the next five months per store and category, beside the units sold.

    A store's mean month of the last year in a category is scaled by what the whole chain shows of growth and
    season; a single store sells too little of a category to show them. Only orders before ``first`` are used.
    """
    units = store(monthly_units(t), "monthly-units").rows
    age = F.months_between(F.lit(first), "month").cast("int")
    history = units.where(F.col("month") < F.lit(first)).withColumn("age", age)
    # One row per calendar month of the seasons looked at.
    chain = history.where(F.col("age") <= 12 * SEASONS).groupBy("age").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
    factors = month_factors({r.age: r.units for r in chain.collect()})
    ahead = [F.struct(F.add_months(F.lit(first), k).alias("month"), F.lit(f).alias("factor")) for k, f in enumerate(factors)]

    # Every store and category has rows, also where nothing was sold; both tables are small.
    grid = t.stores.select("store_id").crossJoin(t.categories.select("category_id"))
    grid = grid.select("*", F.explode(F.array(*ahead)).alias("ahead")).select("store_id", "category_id", "ahead.*")
    usual = history.where("age <= 12").groupBy("store_id", "category_id").agg((F.sum("units") / 12).alias("usual"))
    latest = t.store_orders.agg(F.trunc(F.max("order_date"), "month")).first()[0]
    known = F.col("month") <= F.lit(latest).cast("date")
    return (
        grid.join(usual, ["store_id", "category_id"], "left")
        .join(units, ["store_id", "category_id", "month"], "left")
        .select(
            "store_id",
            "category_id",
            "month",
            F.greatest(F.coalesce(F.col("usual") * F.col("factor"), F.lit(0.0)), F.lit(0.0)).alias("forecast_units"),
            F.when(known, F.coalesce("units", F.lit(0))).alias("actual_units"),
        )
    )
