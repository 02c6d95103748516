"""Operators that clean and prepare text corpora for language-model training.

Every operator takes a DataFrame of documents and returns a DataFrame; the functions in
:mod:`tidepool.llm.jobs` apply them to a folder of tables.
"""
