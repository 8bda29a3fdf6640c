"""Preparing text corpora for training language models.

Each module holds one operator over plain DataFrames and a job that applies it
to the tables of a folder: language identification, near-duplicate grouping,
benchmark decontamination, source mixing, secret scanning, URL filtering,
sharding, embedding deduplication, quality scoring and token counting.
"""
