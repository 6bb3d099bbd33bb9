"""Relational building blocks composed by the jobs in ``shelfrec.plans``."""
