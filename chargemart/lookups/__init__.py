"""Selective lookups, row-level listings and the file layouts that optimize them."""
