"""The broker's tariff table, and the lookups that add missing codes and keep it up to date."""
