"""Bin-pack tokenized documents into training sequences, splitting only those over capacity (Ding et al., 2024).

``pieces`` tokenizes and splits, ``patterns`` plans sequences from the length histogram, and ``job`` assembles them.
"""
