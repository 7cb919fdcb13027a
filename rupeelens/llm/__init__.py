"""Preparing web text for language-model training.

Operators on tables of documents, pages, vectors and conversations: main-text
extraction, near-duplicate groups, language, toxicity, benchmark leaks, URL
filters, chat formatting, exact vector search, byte-level BPE, and the shared
openings and repair of conversations. Every module
holds one operator with its own general interface; ``queries`` applies them to
whole tables.
"""
