"""Preparation of text corpora for language-model training.

Every module holds one operator on a table of documents (or vectors): functions
that take and return DataFrames, so they run on tables from anywhere.
``jobs.py`` applies each operator to the tables of one data folder.
"""
