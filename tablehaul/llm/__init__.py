"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames: quality rules, SimHash
near-duplicates, repeated passages, mixing, packing, nearest neighbours, URL
filters, license scans, toxicity, language-model scores, periodic runs,
conversation repair and byte-pair encoding. ``queries`` applies them to a folder
of tables.
"""
