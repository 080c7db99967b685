"""Operators that prepare a text corpus for training language models.

Tokenising, cleaning, deduplicating, scoring and packing of documents, text extraction from web
pages, and search over embedding vectors. Each module holds one operator with a general interface;
``llm.jobs`` applies them to a folder of tables.
"""
