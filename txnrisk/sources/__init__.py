"""Readers and writers of the raw zone, the processed table and results."""
