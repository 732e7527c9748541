"""Preparing document collections for language-model training.

Every module holds one operator on a DataFrame of documents: counting tokens,
splitting into shards, finding the language, joining near-duplicates, removing
benchmark passages, personal data and repeated passages, fingerprints, and
token files.  ``corpus_queries`` applies them to the tables of a data folder.

All operators read the two columns they are told to (``doc_id`` and ``text``
by default) and ignore any others, so extra columns of any name are harmless.
A null text counts as an empty one.
"""
