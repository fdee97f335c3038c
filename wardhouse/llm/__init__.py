"""Operators that prepare text corpora for training language models.

Each module implements one DataFrame operator; ``jobs`` applies them to a folder of tables. An
operator that adds columns overwrites input columns of the same name and passes all others through.
Nothing else in the library depends on this subpackage.
"""
