"""Preparation of training corpora for language models: filtering, deduplication, mixing and encoding.

The rest of the library does not depend on this package.
"""
