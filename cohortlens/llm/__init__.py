"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and packing.

Each operator is a DataFrame function in its own module; :mod:`cohortlens.llm.queries` applies them to a directory
of tables. Operators read only the columns they need, so other input columns cannot cause name collisions.
"""
