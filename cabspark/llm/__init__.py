"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames and keeps its own general
interface. Each module also has one job function of (spark, data folder)
that applies its operator to a whole corpus table.
"""
