"""Operators that prepare text corpora for language-model training.

Deduplication of lines, documents, passages and vectors, benchmark
decontamination, secret and URL screening, language identification, sequence
packing and sharding. Each module holds one operator over DataFrames;
``queries`` applies them to the ``documents``, ``pages`` and ``embeddings``
tables of a folder.
"""
