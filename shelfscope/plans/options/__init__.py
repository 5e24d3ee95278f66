"""Product variants ("options"), parsed from app screens captured during product lookups."""
