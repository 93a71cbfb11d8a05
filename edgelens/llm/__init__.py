"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface (a DataFrame in, a
DataFrame out); ``edgelens.llm.jobs`` applies them to whole tables.  Nothing
else in the library imports this subpackage.

Rules that hold for every operator unless its docstring says otherwise:

* a null text counts as an empty text, and no row is dropped for it;
* only the columns an operator names are read, so further columns of the
  input, whatever they are called, change nothing;
* an empty input gives an empty result with the same schema.
"""
