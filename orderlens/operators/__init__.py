"""Distributed building blocks that Spark does not ship as one operator."""

from orderlens.operators.graph import connected_components

__all__ = ["connected_components"
           ]
