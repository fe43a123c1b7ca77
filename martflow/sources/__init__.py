"""Readers: landed tables, incremental file folders, topic feeds and collections."""
