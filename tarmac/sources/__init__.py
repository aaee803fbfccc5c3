"""Readers: landing files and lines, the country lookup, the topic, the feed."""
