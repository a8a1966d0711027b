"""Analyses of a labelled corpus.

``doc_categories`` holds assignments ``(doc_id, category)``, ``doc_terms`` holds postings ``(doc_id, term_id)`` and
``stems`` holds the dictionary ``(term_id, stem)``. Ids are compared as exact strings, and rows may be duplicated.
"""
