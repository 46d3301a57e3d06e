"""Fitting, validating and stacking MLlib models.

Models take a DataFrame with a ``features`` vector, a ``label`` and an optional ``weight`` column.
"""
