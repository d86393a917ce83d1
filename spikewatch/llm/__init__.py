"""Preparation of text and vector tables for language-model training.

One module per operation; :mod:`spikewatch.llm.queries` applies them to a
folder of tables. Nothing outside this package imports it.
"""
