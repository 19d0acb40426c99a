"""Reports across all manifests: trade flows, traffic, sender statements and data quality."""
