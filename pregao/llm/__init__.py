"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and the query that applies it to a
folder of tables. Tasks work on bounded slices of Arrow batches; whole tables only ever meet in
Spark's shuffles, and lineage is cut with ``checkpoint()`` in the session's shared folder.
"""
