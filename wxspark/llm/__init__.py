"""Operators that prepare text corpora for training language models.

Each module holds one operator over plain DataFrames: ``toxicity``,
``line_dedup``, ``near_dedup``, ``decontamination``, ``bpe``, ``chat``,
``archive``, ``neighbours``, ``language_model``, ``token_shards``, ``simhash``,
``whitening`` and ``manifest``.  Helpers they share are ``words`` (vectorised word
splitting and hashing), ``components`` (connected components), ``hot_keys`` (joins
with large groups) and ``storage`` (files in shared folders).  ``queries`` applies
the operators to a folder of tables.
"""
