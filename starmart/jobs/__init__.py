"""Batch jobs that read and write the tables of one warehouse environment."""
