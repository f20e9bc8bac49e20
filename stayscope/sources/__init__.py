"""Data sources and sinks: tables, CSV exports, saved models and streaming outputs."""
