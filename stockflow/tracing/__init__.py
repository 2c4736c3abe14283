"""Batch traceability through shared work orders and stock lots."""
