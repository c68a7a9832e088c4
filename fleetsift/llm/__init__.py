"""Prepare a text corpus for training a language model: filter, deduplicate, decontaminate, score, mix and encode it.

Every operator takes a DataFrame with `doc_id` and `text`, and returns `doc_id` with its own output columns. Unless its
docstring says otherwise, it handles edge cases as follows:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null `doc_id` are dropped, since no result could refer to them.
- Rows are deduplicated by `doc_id`. If duplicates differ, the row whose text sorts last is kept.
- Ties between documents are broken by ascending `doc_id`.
- Unused columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
