"""Column expressions shared by the jobs; all run inside the JVM."""

from tessera.functions.text import (
    JVM_BLANKS,
    jvm_split,
    jvm_trim,
    numeric_tokens,
    strict_double,
    strict_int,
    strict_long,
    token_at,
)

__all__ = [
    "JVM_BLANKS",
    "jvm_split",
    "jvm_trim",
    "numeric_tokens",
    "strict_double",
    "strict_int",
    "strict_long",
    "token_at",
]
