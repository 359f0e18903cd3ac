"""Operators that turn raw text, pages and vectors into a corpus for training language models."""
