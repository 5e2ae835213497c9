"""Preparation of text for language-model training: filters, mixing, scoring
and token output over a table of documents. Nothing outside this subpackage
imports it."""
