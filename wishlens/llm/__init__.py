"""Prepare text for training language models: extract, filter, deduplicate, decontaminate, score and tokenize.

Document operators read the columns ``doc_id`` (an integer) and ``text``. Every operator guarantees that:

- Other columns are ignored regardless of name, and the ``drop_`` functions pass them through unchanged.
- Texts are processed in full, without truncation.
- Empty input produces an empty result with the same output schema.

Nothing else in the library imports this package.
"""
