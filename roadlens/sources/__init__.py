"""Readers and writers for event tables, raw event files, topics and documents."""
