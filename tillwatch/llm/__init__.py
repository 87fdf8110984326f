"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and packing.

A document table has an integer ``doc_id`` column and a ``text`` column. It may contain nulls in any column,
duplicate rows and extra columns with any name; each operator's docstring describes how these are handled. The rest
of the library does not depend on this package.
"""
