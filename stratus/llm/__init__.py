"""Operators that prepare a text corpus for training language models.

Each module holds one operator. They share array helpers for words and hashes
(`text_blocks`), connected components (`components`) and tables kept between
steps in the shared checkpoint folder (`staging`).
"""
