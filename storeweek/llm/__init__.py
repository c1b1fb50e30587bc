"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own interface; ``queries`` applies
them with production parameters to the tables ``documents``, ``pages``,
``labels`` and ``benchmark`` of a folder.  Nothing else in the library imports
this package.
"""
