"""Operators that turn a crawl into a language-model training set.

They read plain DataFrames (documents, pages, a benchmark, labels) and return DataFrames;
:mod:`loanbook.llm.queries` applies each to the stored tables. Nothing else in the library
imports this package. Input columns may have any names that do not start with an underscore; an
input column named like an output column of an operator is replaced by it.
"""
