"""Column expressions shared by the readers and operators."""

from implicit_recs.functions.hashing import seeded_hash, seeded_unit
from implicit_recs.functions.text import jvm_split, jvm_trim, parse_int32, valid_int32_text
from implicit_recs.functions.vectors import dot, in_int32_range

__all__ = [
    "dot",
    "in_int32_range",
    "jvm_split",
    "jvm_trim",
    "parse_int32",
    "seeded_hash",
    "seeded_unit",
    "valid_int32_text",
]
