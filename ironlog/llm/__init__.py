"""Preparation of text corpora for language-model training.

Each module holds one operator (DataFrame in, DataFrame out); ``jobs`` applies them
to a folder of tables.  Every operator reads the columns ``doc_id`` and ``text``
unless it says otherwise, treats a null text as empty, and works on whole texts.
"""
