"""Text corpus preparation for language model training: filtering, deduplication, redaction, search and encoding.

The subpackage is optional. It uses the library's general helpers, and nothing else in the library imports it.
"""
