"""Preparation of language-model training data.

Each module holds one operator with its general interface; ``jobs`` applies
the operators to whole tables. Nothing else in the library depends on this
subpackage.
"""
