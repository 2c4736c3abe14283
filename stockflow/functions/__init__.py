"""Shared column expressions for measures, plant-local timestamps and code normalization."""
