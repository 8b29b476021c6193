"""Data tests: each rule returns its offending rows; no rows means the rule passes.

Column rules (not-null, unique, accepted values, not-negative) and key
relationships run on the staged tables, a second set on the written star
tables, and six business rules check payments, items, deliveries and
coordinates.  Row-level rules of one table are counted in a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import FAILED_STATUSES, FINALIZED_STATUSES, ORDER_STATUSES, PAYMENT_TYPES

PAYMENT_TOLERANCE = "0.10"


# business rules
def check_coordinates(geo: DataFrame) -> DataFrame:
    """Distinct points with latitude outside [-90, 90] or longitude outside [-180, 180]."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return geo.where((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180))


def check_delivery_dates(orders: DataFrame) -> DataFrame:
    """Orders marked delivered (exactly) with no readable customer delivery time."""
    return orders.where((F.col("order_status") == "delivered")
                        & F.col("order_delivered_customer_date").isNull()).select(
        "order_id", "order_status", "order_delivered_customer_date")


def _finalized(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_status").isin(*FINALIZED_STATUSES)).select("order_id", "order_status")


def check_payment_totals(orders: DataFrame, payment_totals: DataFrame, item_totals: DataFrame,
                         tolerance: str = PAYMENT_TOLERANCE) -> DataFrame:
    """Finalized orders whose payment differs from price + freight by more than ``tolerance``.

    Compared exactly on decimals, so 0.10 passes and 0.11 fails; NULL never fails.
    """
    expected = F.col("total_price") + F.col("total_freight_value")
    return (_finalized(orders).join(payment_totals.select("order_id", "payment_value"), "order_id")
            .join(item_totals, "order_id")
            .where(F.abs(F.col("payment_value") - expected) > F.lit(tolerance).cast("decimal(18,2)"))
            .select("order_id", "payment_value", expected.cast("decimal(18,2)").alias("expected_payment")))


def check_missing_payments(orders: DataFrame, payment_totals: DataFrame) -> DataFrame:
    """Finalized orders with no payment row."""
    return _finalized(orders).join(payment_totals.select("order_id"), "order_id", "left_anti")


def check_missing_items(orders: DataFrame, item_totals: DataFrame) -> DataFrame:
    """Finalized orders with no item row."""
    return _finalized(orders).join(item_totals.select("order_id"), "order_id", "left_anti")


def check_refund_liability(orders: DataFrame, payment_totals: DataFrame) -> DataFrame:
    """Canceled or unavailable orders that still carry a payment, with the amount."""
    return (orders.where(F.col("order_status").isin(*FAILED_STATUSES)).select("order_id", "order_status")
            .join(payment_totals.select("order_id", "payment_value"), "order_id"))


# column rules
@dataclass(frozen=True)
class ColumnRule:
    kind: str  # not_null, unique, accepted_values, not_negative
    table: str
    column: str
    values: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.table}.{self.column}"


@dataclass(frozen=True)
class Relationship:
    table: str
    column: str
    parent: str
    field: str
    child_label: str
    parent_label: str

    @property
    def name(self) -> str:
        return f"relationships:{self.table}.{self.column}"

    @property
    def label(self) -> str:
        return f"{self.child_label}.{self.column}->{self.parent_label}.{self.field}"


def _rules(table: str, not_null=(), unique=(), not_negative=(), accepted=None) -> list[ColumnRule]:
    rules = [ColumnRule("not_null", table, c) for c in not_null]
    rules += [ColumnRule("unique", table, c) for c in unique]
    if accepted:
        rules += [ColumnRule("accepted_values", table, c, tuple(v)) for c, v in accepted.items()]
    rules += [ColumnRule("not_negative", table, c) for c in not_negative]
    return rules


# Rules on the staged tables.
STAGED_RULES: list[ColumnRule] = [
    *_rules("stage_customers", ["customer_id", "customer_unique_id"], ["customer_id"]),
    *_rules("stage_geolocation", ["latitude", "longitude"]),
    *_rules("stage_order_items", ["order_id", "order_item_id", "product_id", "seller_id", "price",
                                  "freight_value"], not_negative=["price", "freight_value"]),
    *_rules("stage_order_payments", ["order_id", "payment_value", "payment_installments"],
            not_negative=["payment_value", "payment_installments"],
            accepted={"payment_type": PAYMENT_TYPES}),
    *_rules("stage_order_reviews", ["review_id", "order_id"]),
    *_rules("stage_orders", ["order_id", "customer_id"], ["order_id"],
            accepted={"order_status": ORDER_STATUSES}),
    *_rules("stage_products", ["product_id"], ["product_id"]),
    *_rules("stage_sellers", ["seller_id"], ["seller_id"]),
]

# Key relationships between staged tables.
RELATIONSHIPS: list[Relationship] = [
    Relationship("stage_order_items", "order_id", "stage_orders", "order_id", "order_items", "orders"),
    Relationship("stage_order_items", "product_id", "stage_products", "product_id", "order_items", "products"),
    Relationship("stage_order_items", "seller_id", "stage_sellers", "seller_id", "order_items", "sellers"),
    Relationship("stage_order_payments", "order_id", "stage_orders", "order_id", "order_payments", "orders"),
    Relationship("stage_order_reviews", "order_id", "stage_orders", "order_id", "order_reviews", "orders"),
    Relationship("stage_orders", "customer_id", "stage_customers", "customer_id", "orders", "customers"),
]

# Rules on the written star tables.
MART_RULES: list[ColumnRule] = [
    *_rules("dim_customers", ["customer_id", "customer_unique_id"], ["customer_id"]),
    *_rules("fact_order_items", ["order_id", "order_item_id", "product_id", "seller_id"]),
    *_rules("dim_order_reviews", ["review_id", "order_id"]),
    *_rules("fact_orders", ["order_id", "customer_id"], ["order_id"]),
    *_rules("dim_products", ["product_id"], ["product_id"]),
    *_rules("dim_sellers", ["seller_id"], ["seller_id"]),
]

# Business rules and their severity.
BUSINESS_RULES = (("check_coordinates", "error"), ("check_delivery_dates", "warn"),
                  ("check_payment_totals", "warn"), ("check_missing_payments", "warn"),
                  ("check_missing_items", "warn"), ("check_refund_liability", "warn"))

_VIOLATION_SCHEMA = ("table_name", "column_name", "rule", "value", "rows")


def _breaks(rule: ColumnRule) -> Column:
    """Whether a row breaks a rule that can be decided from the row alone."""
    c = F.col(rule.column)
    if rule.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(*rule.values)
    return c.isNull() if rule.kind == "not_null" else c < 0


def column_rule_violations(tables: Mapping[str, DataFrame], rules: Sequence[ColumnRule]) -> DataFrame:
    """One row per (table, column, rule, offending value as text) with the rows holding it.

    Not-null rows carry a NULL value; NULL passes every other rule.  Each table
    is read once for all its rules; a table listed under two names is read for both.
    """
    parts = []
    for df in {id(tables[r.table]): tables[r.table] for r in rules}.values():
        names: dict[tuple, list[str]] = {}  # tables by the rule that they share
        for r in rules:
            if tables[r.table] is df:
                names.setdefault((r.column, r.kind, r.values), []).append(r.table)
        found, labels = [], []
        for number, ((column, kind, values), sharing) in enumerate(names.items()):
            # Whether a value is unique shows only once its rows are counted, so each row counts.
            c, rule = F.col(column), ColumnRule(kind, sharing[0], column, values)
            found.append(F.when(c.isNotNull() if kind == "unique" else _breaks(rule),
                                F.struct(F.lit(number).alias("_rule"), c.cast("string").alias("value"))))
            labels.append(F.struct(F.array(*map(F.lit, sharing)).alias("tables"), F.lit(column).alias("column_name"), F.lit(kind).alias("rule")))
        parts.append(df.select(F.inline(F.array(*found))).where(F.col("_rule").isNotNull())
                     .groupBy("_rule", "value").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.get(F.array(*labels), F.col("_rule")).alias("_label"), "value", "rows")
                     .where((F.col("_label.rule") != "unique") | (F.col("rows") > 1))
                     .select(F.explode("_label.tables").alias("table_name"), "_label.column_name", "_label.rule", "value", "rows"))
    return reduce(DataFrame.unionByName, parts)


def orphan_keys(tables: Mapping[str, DataFrame], relationships: Sequence[Relationship] = RELATIONSHIPS) -> DataFrame:
    """Per relationship, each non-NULL child key with no parent and how many child rows hold it.

    Each table is read once, for all keys that it holds as a child or as a
    parent.  Counted together by key, the orphans are those that no parent holds.
    """
    parents = list(dict.fromkeys((r.parent, r.field) for r in relationships))

    def key(parent: tuple[str, str], column: str, child: int | None = None) -> Column:
        return F.when(F.col(column).isNotNull(), F.struct(
            F.lit(parents.index(parent)).alias("_parent"), F.col(column).cast("string").alias("key_value"), F.lit(child).cast("int").alias("_child")))

    held: dict[str, list[Column]] = {}
    for parent in parents:
        held.setdefault(parent[0], []).append(key(parent, parent[1]))
    for number, r in enumerate(relationships):
        held.setdefault(r.table, []).append(key((r.parent, r.field), r.column, number))
    keys = reduce(DataFrame.unionByName, [tables[name].select(F.inline(F.array(*found))) for name, found in held.items()])
    counted = keys.where(F.col("_parent").isNotNull()).groupBy("_parent", "key_value").agg(
        F.count_if(F.col("_child").isNull()).alias("_known"),
        *[F.count_if(F.col("_child") == number).alias(f"_rows_{number}") for number in range(len(relationships))])
    children = F.array(*[F.struct(F.lit(r.label).alias("relationship"), F.col(f"_rows_{number}").alias("child_rows"))
                         for number, r in enumerate(relationships)])
    return (counted.where(F.col("_known") == 0).select("key_value", F.inline(children)).where(F.col("child_rows") > 0)
            .select("relationship", "key_value", "child_rows"))


def offending_rows(tables: Mapping[str, DataFrame], table: str, rules: Sequence[ColumnRule | Relationship],
                   orphans: DataFrame) -> DataFrame:
    """Each row of ``table`` once for every one of its ``rules`` that it breaks, named in ``rule``.

    The table is read once: every row is tagged with all rules it breaks.  All
    rows that share a value which should be unique break that rule.  Keys
    without a parent are looked up in ``orphans``, the result of :func:`orphan_keys`.
    """
    rows, columns, broken = tables[table], tables[table].columns, []
    for number, rule in enumerate(rules):
        c = F.col(rule.column)
        if isinstance(rule, Relationship):
            orphan = f"_orphan_{number}"
            keys = orphans.where(F.col("relationship") == rule.label).select(F.col("key_value").alias(orphan))
            rows = rows.join(keys, c.cast("string") == F.col(orphan), "left")
            breaks = F.col(orphan).isNotNull()
        elif rule.kind == "unique":
            # Rows without a value pass; their other columns deal them out.
            spread = F.when(c.isNull(), F.xxhash64(*columns))
            rows = rows.withColumn(f"_copies_{number}", F.count(c).over(Window.partitionBy(c, spread)))
            breaks = F.col(f"_copies_{number}") > 1
        else:
            breaks = _breaks(rule)
        broken.append(F.when(breaks, F.lit(rule.name)))
    return rows.select(*columns, F.explode(F.array_compact(F.array(*broken))).alias("rule"))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their counts."""
    return df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field).alias(column)).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Values of ``column`` outside ``values``, with counts; NULL passes."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(*values)).groupBy(column).count()


def check_not_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is below zero."""
    return df.where(F.col(column) < 0)


def rule_results(tables: Mapping[str, DataFrame], rules: Sequence[ColumnRule],
                 relationships: Sequence[Relationship], business: Mapping[str, DataFrame], orphans: DataFrame) -> DataFrame:
    """One row per rule: rule, severity, failures (never capped) and status; ``orphans`` are the :func:`orphan_keys`."""
    spark = next(iter(tables.values())).sparkSession
    listing = ([(r.name, "error", i) for i, r in enumerate(rules)]
               + [(r.name, "error", len(rules) + i) for i, r in enumerate(relationships)]
               + [(name, sev, len(rules) + len(relationships) + i) for i, (name, sev) in enumerate(BUSINESS_RULES)])
    catalog = spark.createDataFrame(listing, "rule string, severity string, _order int")
    violations = column_rule_violations(tables, rules).groupBy("table_name", "column_name", "rule").agg(
        F.when(F.first("rule").isin("unique", "accepted_values"), F.count(F.lit(1)))
        .otherwise(F.sum("rows")).alias("failures")).select(
        F.concat(F.col("rule"), F.lit(":"), F.col("table_name"), F.lit("."), F.col("column_name")).alias("rule"),
        "failures")
    labels = spark.createDataFrame([(r.label, r.name) for r in relationships], "relationship string, rule string")
    orphans = (orphans.groupBy("relationship").agg(F.sum("child_rows").alias("failures"))
               .join(F.broadcast(labels), "relationship").select("rule", "failures"))
    checks = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("rule"), "failures")
        for name, df in business.items()])
    failures = violations.unionByName(orphans).unionByName(checks)
    return (catalog.join(failures, "rule", "left").orderBy("_order")
            .select("rule", "severity", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
                    F.when(F.coalesce("failures", F.lit(0)) == 0, F.lit("pass")).otherwise(F.col("severity"))
                    .alias("status")))


class DataTestError(RuntimeError):
    """Raised when an error-severity data test has failures."""


def raise_for_errors(results: DataFrame) -> None:
    """Fail when any error-severity rule failed; the message lists those rules."""
    failed = [r["rule"] for r in results.where(F.col("status") == "error").select("rule").collect()]
    if failed:
        raise DataTestError(f"{len(failed)} error-severity data tests failed: {', '.join(failed)}")
