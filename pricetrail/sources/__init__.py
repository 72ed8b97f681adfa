"""Readers and writers for lake layers, stored tables, CSV seeds and scratch space."""
