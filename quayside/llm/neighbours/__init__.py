"""Approximate nearest neighbours by inner product, using NN-descent graph construction and greedy graph search."""
