"""Preparation of text corpora for training language models.

Each module holds one operation over a table of documents, web pages or
conversations, and the job that applies it to a whole data folder. Nothing
else in the library imports this package.
"""
