"""Operators that prepare text corpora for training language models.

Deduplication (exact, by line, by fingerprint, by embedding), web archives,
licence scans, language identification, source mixing, byte-pair encoding and
language-model scoring.  Every operator takes and returns DataFrames; the
``*_report`` functions read a data folder and return one row per document,
page or vector.
"""
