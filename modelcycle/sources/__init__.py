"""Typed readers and writers for the tables the model lifecycle works on."""
