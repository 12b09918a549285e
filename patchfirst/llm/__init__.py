"""Prepare a text corpus for training language models: filter, deduplicate, tokenize and shard it.

Operators take ``docs``, a DataFrame with the columns ``doc_id`` and ``text``. Unless documented
otherwise:

- null text is treated as an empty string, and text is never truncated;
- every input row gets its own result, including duplicate rows and null or duplicate IDs;
- other columns pass through unchanged, unless an output column of the same name overwrites them;
- empty input produces an empty DataFrame with the usual output schema.
"""
