"""Reusable column expressions built from Spark built-ins."""
