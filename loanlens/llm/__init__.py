"""Operators for preparing language-model training data from text tables.

Each module holds one operator with a DataFrame interface: exact and near
duplicate removal, repeated-passage removal, benchmark decontamination,
quality, toxicity and URL filters, tokenizers and token files, and chat
formatting. ``queries`` applies them to the tables of a folder.
"""
