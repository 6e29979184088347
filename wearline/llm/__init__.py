"""Text preprocessing operators for language model training. Nothing else in the library depends on them.

Input DataFrames must have ``doc_id`` (an integer) and ``text`` columns. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, even if its ID is null or duplicated;
- rows with the same ID and text are treated as one document and get identical results;
- other columns are ignored, regardless of their names;
- empty input produces empty output.
"""
