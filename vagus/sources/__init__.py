"""Readers for the study's inputs and writers for its products."""
