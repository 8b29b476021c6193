"""Split the raw tables into rows that pass all error-severity data tests and rows that don't."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import to_money
from marketlens.plans.validation import RELATIONSHIPS, STAGED_RULES
from marketlens.sources.sinks import write_table

# Raw tables and their staged names.  Parents come first: a row whose parent is quarantined goes too.
STAGED_NAMES = {
    "customers": "stage_customers", "geolocation": "stage_geolocation", "products": "stage_products",
    "sellers": "stage_sellers", "order_headers": "stage_orders", "order_items": "stage_order_items",
    "order_payments": "stage_order_payments", "order_reviews": "stage_order_reviews",
}

POSITION = {"latitude": "geolocation_lat", "longitude": "geolocation_lng"}


def staged_value(column: str) -> Column:
    """The staged value of a column that a data test names, computed from the raw row."""
    if column in POSITION:
        return F.col(POSITION[column]).cast("double")
    return to_money(column) if column in ("price", "freight_value", "payment_value") else F.col(column)


def with_broken_rules(name: str, raw: DataFrame, kept: Mapping[str, DataFrame]) -> DataFrame:
    """All rows of the raw table ``name`` with ``broken_rules``, the names of the data tests that each one fails.

    ``kept`` holds the rows kept of the tables it refers to.  A key that is NULL
    fails only the rule against NULLs.  Rules on unique keys don't judge single
    rows and are left out.
    """
    staged = STAGED_NAMES[name]
    rows, broken = raw, []
    for rule in STAGED_RULES:
        c = staged_value(rule.column) if rule.table == staged else None
        fails = None if c is None else {"not_null": c.isNull(), "not_negative": c < 0,
                                        "accepted_values": ~c.isin(*rule.values)}.get(rule.kind)
        if fails is not None:
            broken.append(F.when(fails, F.lit(rule.name)))
    if name == "geolocation":
        # NaN is neither: it lies in no range.
        inside = staged_value("latitude").between(-90, 90) & staged_value("longitude").between(-180, 180)
        broken.append(F.when(~inside, F.lit("check_coordinates")))
    for number, link in enumerate(link for link in RELATIONSHIPS if link.table == staged):
        parent = next(table for table, of in STAGED_NAMES.items() if of == link.parent)
        key = f"_parent_{number}"
        rows = rows.join(kept[parent].select(F.col(link.field).alias(key)).distinct(), F.col(link.column) == F.col(key), "left")
        broken.append(F.when(F.col(link.column).isNotNull() & F.col(key).isNull(), F.lit(link.name)))
    return rows.select(*raw.columns, F.array_compact(F.array(*broken)).alias("broken_rules"))


def clean_raw_tables(tables: Mapping[str, DataFrame], output_root: str) -> DataFrame:
    """Store kept and quarantined rows of every raw table and count them: one row per table.

    Each run writes to a new folder below ``clean_tables``.  Its ``kept`` part
    holds the raw tables under their names, so jobs can read it in place of the
    raw data; ``quarantined`` adds ``broken_rules``.  Repeated rows stay together.
    """
    folder = f"{output_root}/clean_tables/{uuid.uuid4().hex}"
    kept, counts = {}, []
    for name in STAGED_NAMES:
        judged = with_broken_rules(name, tables[name], kept)
        passes = F.size("broken_rules") == 0
        kept[name] = write_table(judged.where(passes).drop("broken_rules"), f"{folder}/kept/{name}.parquet")
        quarantined = write_table(judged.where(~passes), f"{folder}/quarantined/{name}.parquet")
        counts.append((name, kept[name].count(), quarantined.count()))
    return tables["customers"].sparkSession.createDataFrame(
        counts, "table_name string, rows_kept bigint, rows_quarantined bigint").select(
        "table_name", (F.col("rows_kept") + F.col("rows_quarantined")).alias("rows_in"), "rows_kept", "rows_quarantined")
