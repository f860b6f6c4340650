"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

All operators process texts of any length without truncation and return an empty result for empty input. Columns
that an operator does not use, regardless of name, are ignored, or passed through if it returns its input rows.
"""
