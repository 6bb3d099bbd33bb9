"""Operators and queries for preparing language-model training text.

Everything here builds on the general helpers of :mod:`shelfrec`; no other
part of the library imports this subpackage.
"""
