"""Column-level functions: every one returns a Spark ``Column`` built from built-ins."""

from floranorm.functions.clean import (
    clean_name,
    squish,
    strip_qualifiers,
    strip_question_marks,
)
from floranorm.functions.grading import (
    classify_by_confidence,
    classify_by_score,
    normalize_score,
    percent_label,
)
from floranorm.functions.names import author_key, with_name_parts

__all__ = [
    "author_key",
    "classify_by_confidence",
    "classify_by_score",
    "clean_name",
    "normalize_score",
    "percent_label",
    "squish",
    "strip_qualifiers",
    "strip_question_marks",
    "with_name_parts",
]
