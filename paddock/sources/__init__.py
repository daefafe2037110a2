"""Readers for landing files and landing snapshots, the nationality lookup and
the layered table store."""
