"""Label review comments with a sentiment, a score, a topic and a key issue."""
