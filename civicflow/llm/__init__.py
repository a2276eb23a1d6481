"""Preparing text and vectors for language-model training: filtering, near-duplicate detection, secret removal,
language identification, source mixing, sharding, sequence packing and vector search.

Each module holds one operator with a general interface and a thin job over the landed tables.
"""
