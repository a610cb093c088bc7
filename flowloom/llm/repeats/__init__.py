"""Deduplication of passages seen earlier in the corpus, using suffix arrays or recompression.

Both methods assign each text window an anchor, a substring chosen solely from the window's content.
Identical windows have identical anchors, so only text around repeated anchors needs to be compared,
and the comparison can be sharded by anchor without missing a match.
"""
