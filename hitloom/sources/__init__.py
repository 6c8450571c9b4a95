"""Readers and writers for exports, stored tables and intermediate results."""
