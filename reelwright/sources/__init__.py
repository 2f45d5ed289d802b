"""Readers for tables, CSV exports, landing directories and service responses."""
