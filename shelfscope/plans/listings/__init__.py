"""Track product availability and prices in a grocery app's daily listing."""
