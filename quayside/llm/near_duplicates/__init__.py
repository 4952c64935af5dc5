"""Near-duplicate detection using MinHash signatures, a multi-index Hamming join and exact Jaccard verification."""
