"""Tests for the text jobs. All messages and sequences are synthetic."""

import random
import re

import numpy as np
import pandas as pd
import pytest
from millrace.plans import text
from millrace.sources.outputs import Outputs
from tests import awkward


def test_masking_removes_whole_words_until_target_is_reached(spark, awkward_dir):
    answers = {qa_id: answer for qa_id, _, _, answer, _ in awkward.qa_pairs()}
    for row in text.text_word_masking(spark, awkward_dir).collect():
        tokens = re.split(r"(\w+)", answers.pop(row.qa_id))
        pattern = "".join(
            f"(?:{token}|(\\.\\.\\.))" if index % 2 else re.escape(token)
            for index, token in enumerate(tokens)
        )
        masked_lengths = [
            len(word)
            for word, mask in zip(
                tokens[1::2], re.fullmatch(pattern, row.masked_text).groups()
            )
            if mask
        ]
        assert (row.target_chars, row.removed_chars) == (
            3 * len("".join(tokens)) // 10,
            sum(masked_lengths),
        )
        assert sum(masked_lengths) >= row.target_chars or len(masked_lengths) == len(
            tokens[1::2]
        )
        assert (
            not masked_lengths
            or sum(masked_lengths) - max(masked_lengths) < row.target_chars
        )
    assert not answers


def test_encoded_sequences_match_saved_vocabulary(spark, tmp_path):
    (tmp_path / "records.txt").write_text(">u1|1|T0|v1\nTAU\nUA\n>u2|2|T1|v1\n")
    rows = text.encode_sequence_files(
        spark, str(tmp_path / "records.txt"), str(tmp_path / "output")
    ).collect()
    assert Outputs(spark, str(tmp_path / "output")).load("vocabulary") == [
        "-",
        "A",
        "T",
        "T0",
        "T1",
        "U",
    ]
    assert [(row.accession, row.encoded, row.target) for row in rows] == [
        ("1", [2, 1, 5, 5, 1], 3),
        ("2", [], 4),
    ]
