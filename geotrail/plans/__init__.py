"""Analyses and jobs over the loaded tables and the raw dataset."""
