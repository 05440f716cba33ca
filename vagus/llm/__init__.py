"""Preparing text for language-model training: scoring, tokenizing, filtering and removing duplicates.

Each module holds one operator with a general interface, and a query function
of (spark, data folder) that applies it to a whole table.
"""
