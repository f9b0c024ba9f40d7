"""Operators that prepare training text: filtering, de-duplication, decontamination and mixing."""
