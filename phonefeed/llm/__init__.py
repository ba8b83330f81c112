"""Operators that prepare text for language-model training.

Listing titles, seller pages and support chats are the feed's free text; these operators
filter it, remove copies and benchmark questions, and write it in the shapes a training
job reads. Nothing outside this package imports it.
"""
