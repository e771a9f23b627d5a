"""Declarative schemas and validation rules for each type of source file."""
