"""Serving layer: message envelopes, the record store, and its exports and reports."""
