"""Output sinks: scratch tables, published tables and user-facing file exports."""
