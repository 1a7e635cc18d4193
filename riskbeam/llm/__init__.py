"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents or embeddings;
``queries`` applies them to whole tables with production parameters.
"""
