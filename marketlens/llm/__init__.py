"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (or conversations);
``queries`` applies them to the tables of a data folder.
"""
