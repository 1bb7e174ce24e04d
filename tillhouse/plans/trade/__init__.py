"""Carts, orders, payments and refunds: fact tables, windowed aggregations, alerts and reports."""
