"""Sync the product catalog from the listing pages of a price-comparison site."""
