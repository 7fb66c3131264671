"""Text preparation for language model training: extraction, filtering, deduplication, formatting and packing.

No other part of the library imports this package. All of its operators follow these conventions:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Input columns pass through. An output column overwrites any input column with the same name.
- Empty input produces an empty result with the usual schema.
"""
