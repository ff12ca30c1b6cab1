"""Batch jobs that read a library and write tables to an output directory."""
