"""Preparation of text for training language models: identification, duplicates, mixing, packing, output."""
