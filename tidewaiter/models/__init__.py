"""Models of headings, weights, prices and importers, trained on historical manifests."""
