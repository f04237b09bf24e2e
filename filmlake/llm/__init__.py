"""Preparation of text corpora for language-model training: identification of
languages, removal of repeated text, extraction, archiving, counting, mixing and
tokenising of documents, and exact vector search.

Each module holds one operator with a general interface, and a function of a
session and a table folder that runs it over the folder's whole table.
"""
