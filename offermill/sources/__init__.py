"""Data sources: stored tables, topics, text files and stream replays."""
