"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface.  ``queries``
applies them to the tables ``documents``, ``embeddings`` and ``pages`` of a
folder.  Operators read only the columns they are told to; other columns,
whatever their names, are ignored or passed through as each docstring says.
"""
