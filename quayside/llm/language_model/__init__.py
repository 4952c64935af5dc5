"""An n-gram language model with Katz back-off, trained on a full corpus and stored in partitioned tables."""
