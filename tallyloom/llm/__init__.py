"""Operators that prepare text for language-model training, as Spark jobs over tables of documents.

Each module holds one operator; :mod:`tallyloom.llm.queries` applies them to a
folder of tables.  Nothing outside this package imports it.
"""
