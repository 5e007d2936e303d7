"""Retail sales analytics on Apache Spark: a star schema, reports and scores from ERP exports."""

from starmart.sources.warehouse import Warehouse

__all__ = ["Warehouse"]
