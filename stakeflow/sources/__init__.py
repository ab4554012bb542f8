"""Readers and writers at the edges of the pipelines."""

from stakeflow.sources.tables import Tables, load_tables, INPUT_SCHEMAS
from stakeflow.sources.class_lines import parse_class_lines, rejected_class_lines, manager_classes

__all__ = ["Tables", "load_tables", "INPUT_SCHEMAS", "parse_class_lines", "rejected_class_lines", "manager_classes"]
