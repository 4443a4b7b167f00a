"""Operators that prepare text for training language models. Nothing else in the library depends on them.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise,
null text is treated as empty, texts are processed in full, other columns are ignored regardless of
name, and empty input produces empty output. See `README.md` in this directory for a guide.
"""
