"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator with a general interface, and a thin query that
applies it to a folder of tables with production parameters.
"""
