"""Feeds, lake layout, and the bronze / silver / gold storage steps."""
