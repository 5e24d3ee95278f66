"""Price audit: verify watchlist prices against the sellers' own pages."""
