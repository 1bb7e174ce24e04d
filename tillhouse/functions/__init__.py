"""Column expressions for shop-local time, safe casting of raw strings, text cleaning and JSON parsing."""
