"""Operators that prepare a text corpus for training language models.

Each operator takes and returns DataFrames; ``queries`` applies them to the tables of a data folder.
Unless its docstring says otherwise, a document operator follows these conventions:

* It reads the ``text`` column without truncation and treats NULL as an empty string.
* It returns one row per input row, so duplicate rows are preserved and get identical results.
* It preserves the input columns, overwriting any that share a name with a result column.
* Offsets are zero-based and measured in code points; end offsets are exclusive.
* Empty input produces an empty result with the usual schema.

To bound memory, the operators lower ``spark.sql.execution.arrow.maxBytesPerBatch`` unless the
session has already set it.
"""
