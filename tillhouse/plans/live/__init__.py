"""Watermarked variants of selected jobs, for live dashboards.

They allow a few seconds for late rows and then evict their state, so the cost of a batch doesn't grow with history.
The corresponding non-watermarked jobs also count every late row and remain the source of truth.
"""
