"""Operators that turn a document corpus into training data.

Each module holds one operator, which takes DataFrames, and the job
``(spark, data_dir)`` that applies it to a whole table. A document has the
columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; operators
read the ones they need by name and ignore any others. A word is a maximal
run of characters other than blanks and the control characters tab to
carriage return.
"""
