"""Incremental maintenance: streaming labor hours and the keyed measures table."""
