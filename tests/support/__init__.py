"""Shared test support: reference models of every query, edge-case data and comparison helpers."""
