"""Readers that turn landed CSV lines, API documents and crawled HTML into tables."""
