"""Text corpus preparation for language-model training: filtering, deduplication, scoring, tokenization and sharding.

This subpackage is separate from the retail jobs, none of which imports it. Its executor-side code is serialized
with the tasks, so executors need the third-party libraries installed but not this package.
"""
