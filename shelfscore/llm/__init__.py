"""Operators that prepare text for training language models.

All operators follow three conventions. Null text is treated as empty. Duplicate rows are separate
documents, and ids may be null or non-unique. Operators that add columns preserve all input columns,
except that an output column overwrites an input column of the same name.
"""
