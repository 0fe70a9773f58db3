"""Turn a raw text corpus into training data: extract, filter, deduplicate, tokenize and shard.

Document DataFrames have the columns ``doc_id`` (an integer) and ``text``. Operators that pass
through input columns overwrite any that share a name with an output column and preserve all
others, regardless of name. Empty input produces an empty result with the usual schema.
"""
