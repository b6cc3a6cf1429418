"""Operators for preparing language-model training data from a document corpus.

Each module holds one operator; ``queries`` applies them to the project's tables.  Nothing else in
the package depends on this subpackage.
"""
