"""Manifest lines: validation, weights, document order and uploaded versions."""
