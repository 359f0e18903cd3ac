"""Readers of the raw inputs and writers of the storage layers."""
