"""Preparing text corpora for training language models: quality scoring, exact, near and
passage-level deduplication, source mixing, tokenised files, packing, sharding, vector
search and archive fixity.

Every operator takes and returns DataFrames.  Columns it adds replace input columns of the
same name; columns it needs on the way get names that the input does not use.  ``jobs``
applies each operator to the tables of a corpus folder.
"""
