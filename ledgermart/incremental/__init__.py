"""Incrementally update the audited layer and its marts as deliveries arrive, without a rebuild."""
