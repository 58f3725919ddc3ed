"""Encoding and decoding of quotes as keyed UTF-8 JSON messages for both topics."""
