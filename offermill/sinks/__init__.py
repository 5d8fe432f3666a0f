"""Data sinks: result stores, upsert tables and file exports."""
