"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` and a
``text``. Other columns may have any name and never affect the result. Null text is treated as
empty, text is never truncated, and empty input produces an empty result.
"""
