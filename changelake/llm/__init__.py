"""Operators that prepare text corpora for training language models.

In addition to their documented behavior, all operators follow these rules:

- Each text is processed whole. Task memory scales with the longest text, not the total input size.
- Every input row gets a result, including duplicates and rows without an ID.
- Empty input produces an empty result with the usual schema.
- Other columns pass through unchanged, except that an output column replaces an input column of the same name.
"""
