"""Text corpus preparation for LLM training: deduplication, scoring, cleaning and mixing.

Nothing else in the library depends on this package. ``queries`` applies each operator to a
directory of tables.
"""
