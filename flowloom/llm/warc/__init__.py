"""Zstandard-compressed WARC files: a dictionary frame followed by one frame per record."""
