"""Search analytics: keyword tokenization, counts and rankings, and sensitive search terms."""
