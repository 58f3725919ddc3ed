"""Data sinks: tables with idempotent writes, and receivers for pushed envelopes."""
