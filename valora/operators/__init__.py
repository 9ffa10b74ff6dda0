"""Relational building blocks: cleaning, imputation, ranking, joins, models."""
