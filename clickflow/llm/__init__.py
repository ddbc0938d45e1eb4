"""Operators that turn a crawled text corpus into training data.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a data folder.
"""
