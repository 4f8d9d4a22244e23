"""Incremental maintenance of latest scores and metrics as scoring results arrive."""
