"""The lineage of staged, intermediate and star tables as one object.

``OrderModel`` wires the staging and star functions together so every job
builds on the same definitions.  Each property is a lazy DataFrame, created
once per model, so a job that uses a table twice shares one plan fragment.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import staging, star
from marketlens.sources.raw import RawTables


class OrderModel:
    """Staged and star-schema tables derived from one folder of raw tables."""

    def __init__(self, spark: SparkSession, raw: RawTables | dict[str, DataFrame]):
        self.spark = spark
        self._raw = raw

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> OrderModel:
        return cls(spark, RawTables(spark, data_dir))

    def raw(self, name: str) -> DataFrame:
        if isinstance(self._raw, dict):
            return self._raw[name]
        return self._raw.table(name)

    # staged tables
    @cached_property
    def customers(self) -> DataFrame:
        return staging.stage_customers(self.raw("customers"))

    @cached_property
    def sellers(self) -> DataFrame:
        return staging.stage_sellers(self.raw("sellers"))

    @cached_property
    def geolocation(self) -> DataFrame:
        return staging.stage_geolocation(self.raw("geolocation"))

    @cached_property
    def items(self) -> DataFrame:
        return staging.stage_order_items(self.raw("order_items"))

    @cached_property
    def payments(self) -> DataFrame:
        return staging.stage_order_payments(self.raw("order_payments"))

    @cached_property
    def reviews(self) -> DataFrame:
        return staging.stage_order_reviews(self.raw("order_reviews"))

    @cached_property
    def orders(self) -> DataFrame:
        return staging.stage_orders(self.raw("order_headers"))

    @cached_property
    def products(self) -> DataFrame:
        return staging.stage_products(self.raw("products"))

    @cached_property
    def states(self) -> DataFrame:
        return self.raw("state_names")

    # intermediate tables
    @cached_property
    def zip_centroids(self) -> DataFrame:
        return star.zip_centroids(self.geolocation)

    @cached_property
    def item_totals(self) -> DataFrame:
        return star.order_item_totals(self.items)

    @cached_property
    def payment_totals(self) -> DataFrame:
        return star.order_payment_totals(self.payments)

    @cached_property
    def cleansed_orders(self) -> DataFrame:
        return self.fact_orders.select(*self.orders.columns)

    @cached_property
    def finalized_orders(self) -> DataFrame:
        return star.finalized_customer_orders(self.fact_orders, self.customers)

    # star schema
    @cached_property
    def fact_orders(self) -> DataFrame:
        return star.fact_orders(self.orders, self.payment_totals)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self.items

    @cached_property
    def dim_customers(self) -> DataFrame:
        return star.dim_customers(self.customers, self.zip_centroids, self.states)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return star.dim_sellers(self.sellers, self.zip_centroids, self.states)

    @cached_property
    def dim_products(self) -> DataFrame:
        return self.products

    @cached_property
    def dim_order_reviews(self) -> DataFrame:
        return self.reviews
