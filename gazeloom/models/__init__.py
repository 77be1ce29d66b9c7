"""Score prediction models: data splitting, fitting, validation, selection and tuning.

The input is a DataFrame with key columns, non-null double features and a double ``label``.
"""
