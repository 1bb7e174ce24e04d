"""Product comments: fact tables, moderation against the sensitive-word list, and rating prediction from text."""
