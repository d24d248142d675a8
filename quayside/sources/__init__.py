"""Readers for job inputs: landing files, archives, run logs and exported tables."""
