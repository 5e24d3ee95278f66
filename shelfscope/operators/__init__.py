"""Generic DataFrame operators with no shop- or job-specific logic."""
