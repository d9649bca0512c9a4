"""Operations that prepare text corpora for language-model training.

Each module holds one operator that takes DataFrames, plus the job that applies
it to the tables of a data folder. Nothing outside this package imports it.
"""
