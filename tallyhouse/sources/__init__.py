"""Readers and writers: typed change logs, feed pages, snapshot pages, JSON lines."""
