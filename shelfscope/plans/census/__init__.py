"""Analyze app test runs: the product cards observed while scrolling and the recorded test steps."""
