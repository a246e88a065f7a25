"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames, keeps its input whole and defines
its result for nulls, empty and very long texts, ties and repeated rows. The
jobs in ``mercato.llm.jobs`` apply them to the tables of one data folder.
"""
