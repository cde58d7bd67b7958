"""Preparation of training text: de-duplication, scoring, packing and token files."""
