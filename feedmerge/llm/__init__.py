"""Preparing text corpora for model training: filtering, deduplication, mixing, sharding.

Every operator takes DataFrames and keeps the caller's columns; ``jobs`` applies each one
to the tables of a data directory.
"""
