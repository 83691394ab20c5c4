"""Text corpus preprocessing for language model training.

Operators take a documents table with an integer `doc_id` and a `text` column; some also read `lang`
and `source`. Null values and duplicate rows are allowed. Other columns, regardless of name, are
ignored, or passed through by the functions that return documents.

Words, lines and shingles are compared by 64-bit hashes, with a collision probability of about
5e-20 per comparison.

Nothing outside this subpackage imports it.
"""
