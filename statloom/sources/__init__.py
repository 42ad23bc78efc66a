"""Readers for input tables and landing directories, and writers for warehouse tables."""
