"""Relational building blocks of the ownership pipelines, each a DataFrame -> DataFrame function."""
