"""Text corpus preprocessing for language model training.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Each docstring
describes how nulls, duplicate rows and extra columns are handled. A task holds a bounded chunk of
the corpus in memory, or a single document if that is larger. Intermediate results are written to
the shared checkpoint directory.
"""
