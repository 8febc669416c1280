"""Text corpus preparation for language-model training: filter, deduplicate, scan, mix, pack and archive.

Nothing else in the library depends on this subpackage.
"""
