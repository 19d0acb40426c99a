"""Screening across manifests: duplicate cargo, suspicious codes and prices, related importers."""
