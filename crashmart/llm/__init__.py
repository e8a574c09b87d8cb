"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. Unless an operator documents otherwise:

* null text is treated as empty, and each text is processed whole, so a task's longest text must fit in memory;
* documents are ordered by id, nulls last, with a hash of the text as the tiebreaker;
* rows with the same id and text count as one document and all receive that document's result;
* an output column overwrites an input column of the same name, and other input columns do not affect the result;
* empty input produces an empty result with the usual schema.
"""
