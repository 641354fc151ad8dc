"""Preparation of text for training language models."""
