"""Readers for the landing tables and the raw feed/API payloads."""
