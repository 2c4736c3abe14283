"""Approximate aggregations using small mergeable sketches, where exact results would need a full shuffle."""
