"""Operators that prepare a text corpus for training a language model.

Nothing else in ``larder`` depends on this package. See its ``README.md`` for usage.

Unless documented otherwise, operators add columns and preserve all input rows, including
duplicates, so empty input produces empty output. Added columns overwrite input columns of the
same name; all other columns pass through. Texts are never truncated, regardless of length.
"""
