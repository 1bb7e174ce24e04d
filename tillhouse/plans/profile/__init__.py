"""User profiles: cleaned behaviour data, preferences, and rule-based and model-based tags."""
