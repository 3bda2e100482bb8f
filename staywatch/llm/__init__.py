"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``); ``queries`` applies them to the stored tables.
Null texts count as empty, extra columns are ignored, and an empty table gives an
empty result, unless an operator's docstring says otherwise.
"""
