"""Operators that turn a table of documents into training data: counting and storing tokens, packing
sequences, quality, language and personal-data labels, duplicates, and mixing sources."""
