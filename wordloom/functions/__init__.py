"""Column -> Column helpers, usable in any ``select`` or ``withColumn``."""

from wordloom.functions.paths import derive_doc_id, file_name, folder_name
from wordloom.functions.text import (
    clean_text,
    fold_case,
    is_blank,
    strip_digits,
    strip_patterns,
    strip_punctuation,
    token_separators_to_space,
)

__all__ = [
    "clean_text",
    "derive_doc_id",
    "file_name",
    "fold_case",
    "folder_name",
    "is_blank",
    "strip_digits",
    "strip_patterns",
    "strip_punctuation",
    "token_separators_to_space",
]
