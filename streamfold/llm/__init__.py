"""Operators that prepare text collections for language-model training.

Each module holds one operator over a table of documents (or pages); ``queries``
applies them to whole tables. Nothing else in the library imports this package.
"""
