"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a plain ``DataFrame -> DataFrame`` function;
``reports`` applies them to a folder of Parquet tables.
"""
