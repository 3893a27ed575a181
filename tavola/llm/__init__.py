"""Operators for preparing language-model training text.

Each module holds one operator that works on any DataFrame with an id and a
text (or vector) column; ``queries`` applies them to a folder of tables.
"""
