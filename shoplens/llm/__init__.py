"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame -> DataFrame functions;
`queries` applies them to a folder of tables.
"""
