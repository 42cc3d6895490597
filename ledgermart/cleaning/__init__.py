"""Cleans raw lines into the audited layer.

Steps: quarantine, normalize, classify, deduplicate, match cancellations and assign product names.
"""
