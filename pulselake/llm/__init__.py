"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with a long `doc_id` and a string `text`; vector search
takes `vec_id` and `embedding`. Unless an operator documents otherwise:

- null text is treated as empty, and texts are never truncated;
- each input row produces one output row, so duplicate rows produce duplicate results;
- empty input produces empty output;
- other columns pass through, including nulls, unless an output column with the same name
  overwrites them.

Nothing else in the library depends on this package.
"""
