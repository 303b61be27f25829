"""Column-level functions: decoding, labelling, time and rounding.

Everything here returns ``Column`` expressions or applies narrow
``select``/``generate`` steps, so it stays inside whole-stage code
generation and works unchanged on streaming DataFrames.
"""
