"""Batch jobs: each reads its input paths, runs operators and writes tables to an output directory."""
