"""Finished-goods inbound analytics for manufacturing warehouses, on Spark."""

from stockflow.config import Audit, InboundRules
from stockflow.sources.warehouse import Warehouse

__all__ = ["Audit", "InboundRules", "Warehouse"]
