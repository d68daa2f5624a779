"""Approximate aggregations using sketches whose size is bounded regardless of log volume."""
