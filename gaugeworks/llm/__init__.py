"""Training-data operators: tokens, shards, mixes, near copies, page text, secrets, quality and vectors.

Each module holds one operator with a general interface and a query that applies it to the
tables of a corpus folder. Nothing else in the library imports this package.
"""
