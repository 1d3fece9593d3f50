"""Operators that prepare training text: quality rules, deduplication, decontamination, packing and archives."""
