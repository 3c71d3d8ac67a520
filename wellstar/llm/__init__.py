"""Prepare a text corpus for language-model training: inspect, filter, score, deduplicate, mix and shard.

Documents are rows with an integer `doc_id` and a `text` column. Unless its docstring says otherwise,
every operator handles edge cases the same way:

- It returns one row per input row, so duplicates are preserved and empty input gives empty output.
- Null text is treated as an empty string. Text is never truncated.
- A null or duplicate `doc_id` is passed through like any other value.
- Unused columns have no effect. When an operator adds columns to its input, they overwrite
  input columns of the same name.

Nothing else in the library imports this package.
"""
