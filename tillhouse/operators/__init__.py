"""DataFrame operations with no Spark built-in, written to be skew-safe so that a hot key never overloads one task."""
