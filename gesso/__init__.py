"""Gesso: a PySpark warehouse for a catalogue of painters and their paintings."""
