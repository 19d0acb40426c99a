"""Incremental table updates. Late data is always accepted, so no stream uses a watermark."""
