"""PySpark jobs for catalog sync, price audits and listing validation over captured shop pages."""
