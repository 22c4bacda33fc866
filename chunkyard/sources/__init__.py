"""Readers and writers for the data lake's file formats and directory layouts."""
