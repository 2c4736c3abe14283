"""Inbound pipeline steps run in isolation, to trace where rows are dropped, duplicated or modified."""
