"""Structured Streaming jobs over landed CSV files.

Each job reads the raw zone as a file stream, cleans rows exactly as the
batch load does, and writes through a checkpoint, so a stopped stream
resumes where it stopped and every file counts once.
"""
