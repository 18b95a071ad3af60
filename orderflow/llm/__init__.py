"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface; ``queries``
applies every operator to the tables of a folder. Nothing outside this
subpackage imports it.
"""
