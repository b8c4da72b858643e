"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, null text is treated as empty, an empty input produces an empty result,
duplicate rows get no special handling, and an output column overwrites any input column of the same name.
"""
