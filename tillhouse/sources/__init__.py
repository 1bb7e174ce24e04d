"""Utilities for reading the shop's raw inputs, parsing their messages, and writing tables."""
