"""Near-duplicate detection using b-bit MinHash, with every match verified on full shingle sets."""
