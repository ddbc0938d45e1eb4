"""Sinks: day-partition overwrites, text export and HTTP delivery."""
