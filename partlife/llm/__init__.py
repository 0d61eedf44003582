"""Text corpus preprocessing for language model training, and embedding search.

Nothing else in the library depends on this package.
"""
