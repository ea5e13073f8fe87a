"""Text preprocessing for language-model training: filter, deduplicate, decontaminate, score, encode and shard.

*Documents* are a DataFrame with ``doc_id`` and ``text`` columns. Operators that evaluate each text
independently append their columns, overwriting any with the same name. The others return ``doc_id`` with
their results and ignore extra columns. The ``drop_`` functions filter rows without modifying them.

Nothing else in the library imports this package.
"""
