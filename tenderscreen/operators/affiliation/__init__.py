"""Affiliations between firms: registry details, corporate links, technical traces and documents.

Firms are always matched by tax id, never by name or address.
"""
