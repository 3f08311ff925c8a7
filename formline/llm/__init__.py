"""Operators for preparing training text: quality, near duplicates, decontamination, privacy, tokens and archives."""
