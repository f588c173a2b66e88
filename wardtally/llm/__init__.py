"""Text corpus preprocessing for language model training.

Each operator lives in its own module, and takes and returns DataFrames. A corpus must have the
columns ``doc_id`` (bigint) and ``text``. Unless documented otherwise, an operator returns one row
per input row, preserves the input columns, and overwrites any that share an output column's name.

``queries`` binds the operators to a dataset folder. The rest of the library does not depend on
this package.
"""
