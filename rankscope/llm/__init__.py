"""Preparation of text corpora for language-model training.

Each module holds one operation on a table of documents (doc_id, text, lang, source, n_chars);
``jobs`` applies them to a folder of tables.
"""
