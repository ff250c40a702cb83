"""Relational operators of the medallion and report layers."""
