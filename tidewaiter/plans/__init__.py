"""End-to-end jobs that validate inputs, quarantine bad rows and publish their tables together."""
