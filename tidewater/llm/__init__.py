"""Operators for preparing text corpora: duplicates, leaks, secrets, personal data, language, shards and tokens.

Every operator takes DataFrames with at least ``doc_id`` and ``text`` and keeps its own general interface; the
``job_*`` functions read the ``documents`` table of a folder and return one digest row per document.
"""
