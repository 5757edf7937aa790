"""Jobs that process free text and character sequences."""

from millrace.plans.text.rewriting import (
    text_structure_signals,
    text_word_masking,
    text_word_reorder,
)
from millrace.plans.text.sequences import encode_sequence_files

__all__ = [
    "encode_sequence_files",
    "text_structure_signals",
    "text_word_masking",
    "text_word_reorder",
]
