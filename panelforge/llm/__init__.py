"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the job that runs it over a folder of tables: deduplication
(``substrings``, ``suffixes``, ``jaccard``), filters (``quality``, ``toxicity``, ``benchmarks``,
``secrets``), and output formats (``pieces``, ``chat``, ``shards``). ``rolling`` and ``meeting`` hold
the hashing and the shuffles that the deduplication operators share.
"""
