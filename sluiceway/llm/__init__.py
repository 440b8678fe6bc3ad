"""Operators that turn a raw text corpus into training data for language models.

Each module provides one operator that works on any DataFrame with the required columns.
``queries`` applies them to the corpus tables in a data folder. Nothing else in the library imports
this package.

Unless an operator documents otherwise, null text is treated as empty, duplicate rows get identical
results, and empty input produces empty output. An output column replaces an input column of the
same name, and all other columns pass through. Invalid UTF-8 bytes are decoded as U+FFFD.
"""
