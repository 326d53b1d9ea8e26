"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own interface, and the job that runs it
over the ``documents`` (or ``conversations``) table of a folder.
"""
