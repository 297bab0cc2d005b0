"""Readers: tracker tables with declared types, and schemas listed at job start."""
