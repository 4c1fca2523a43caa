"""Shared column expressions and keyed-row helpers."""
