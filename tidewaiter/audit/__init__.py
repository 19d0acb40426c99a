"""The audit: which declared goods are too cheap, under anti-dumping measures or unknown."""
