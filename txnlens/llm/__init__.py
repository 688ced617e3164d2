"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and any further columns) and a function of ``(spark, data_dir)`` that applies
it to the whole ``documents`` table of a folder.
"""
