"""Text corpus preparation for language model training: archiving, filtering, mixing, tokenizing.

The rest of the library does not depend on this package.
"""
