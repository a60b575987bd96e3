"""Synthetic labelled examples for bootstrapping models when no labelled data is available.

All data is generated from a seed: no page, person or credential is real. Each trainer also accepts
a table of reviewed examples, which will give better results on a real corpus.
"""
