"""Readers and writers: tables, stored API responses, CSV files and fitted models."""
