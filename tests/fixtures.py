"""Builders for small raw tables written inside tests.

All ids, places and amounts here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.model import OrderModel
from marketlens.sources.schemas import RAW_SCHEMAS


def raw(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def model(spark: SparkSession, **tables: list[dict]) -> OrderModel:
    frames = {name: raw(spark, name, tables.get(name, [])) for name in RAW_SCHEMAS}
    return OrderModel(spark, frames)


def order(oid: str, customer: str = "c1", status: str = "delivered", purchase: str = "2018-01-01 10:00:00",
          carrier: str | None = None, delivered: str | None = None, estimate: str | None = None,
          approved: str | None = None) -> dict:
    return {"order_id": oid, "customer_id": customer, "order_status": status,
            "order_purchase_timestamp": purchase, "order_approved_at": approved,
            "order_delivered_carrier_date": carrier, "order_delivered_customer_date": delivered,
            "order_estimated_delivery_date": estimate}


def item(oid: str, n: int = 1, product: str = "p1", seller: str = "s1", price: float = 10.0,
         freight: float = 0.0) -> dict:
    return {"order_id": oid, "order_item_id": n, "product_id": product, "seller_id": seller,
            "shipping_limit_date": "2018-01-02 00:00:00", "price": price, "freight_value": freight}


def payment(oid: str, value: float, seq: int = 1, kind: str = "credit_card", installments: int = 1) -> dict:
    return {"order_id": oid, "payment_sequential": seq, "payment_type": kind,
            "payment_installments": installments, "payment_value": value}


def customer(cid: str, person: str | None = None, zip_code: str = "01001", state: str = "AA") -> dict:
    return {"customer_id": cid, "customer_unique_id": person or cid, "customer_zip_code_prefix": zip_code,
            "customer_city": "town", "customer_state": state}
