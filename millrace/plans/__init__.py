"""Marts and layers as DataFrame functions, with the tables they are stored in."""
