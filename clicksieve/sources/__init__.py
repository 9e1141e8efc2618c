"""Data sources: archived tables, topics, log folders, replays and synthetic traffic."""
