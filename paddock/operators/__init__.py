"""Reusable DataFrame operators: key checks, de-duplication, lookups, graphs."""
