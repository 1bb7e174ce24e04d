"""Dimension tables: rule-driven loading, maintenance, export and history."""
