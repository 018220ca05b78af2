"""Operators that prepare text and vectors for training: deduplication, quality
scores, fingerprints, licence scans, mixing, packing and token files.

Each module holds one operator with a general interface and a thin job of
``(spark, source_dir)`` that applies it to a whole table.
"""
