"""Operators that turn a text corpus into training data for language models.

They take DataFrames of documents (``doc_id``, ``text``) or pages (``page_id``, ``url``, ``html``)
and handle edge cases consistently. Unless a function documents otherwise:

- Null text is treated as an empty string, and long text is never truncated.
- Each input row gets its own result, including duplicate rows and rows with null or duplicate ids.
- An empty input DataFrame produces an empty output DataFrame.
- Extra columns do not affect the result, whatever their names. Functions that return their input
  rows pass these columns through, except those they are documented to add or replace.
"""
