"""Rendering records and prompts for the summarising model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.text import col_of

# Labels of the five lines a contact record renders to, in order.
RECORD_LABELS = [
    ("Customer ID", "id"),
    ("Customer Name", "name"),
    ("Email", "email"),
    ("Phone", "phone"),
    ("Website", "website"),
]

# Instruction put in front of the joined records of a batch.
SUMMARY_INSTRUCTION = "\nSummarize the following customer data\nin 5 concise bullet points.\n\n"

# Text printed in place of a null value.
NULL_TEXT = "None"


def text_or_none(c, null_text: str = NULL_TEXT) -> Column:
    return F.coalesce(col_of(c).cast("string"), F.lit(null_text))


def render_record(values=None, labels=RECORD_LABELS, null_text: str = NULL_TEXT) -> Column:
    """``"\\n<label>: <value>"`` for each field, then a final newline.

    Values are inserted verbatim; a null value prints as ``None`` and never
    nulls the whole record. ``values`` maps a field to a Column override.
    """
    values = values or {}
    parts = []
    for label, field in labels:
        parts.append(F.lit(f"\n{label}: "))
        parts.append(text_or_none(values.get(field, F.col(field)), null_text))
    parts.append(F.lit("\n"))
    return F.concat(*parts)


def render_prompt(text, instruction: str = SUMMARY_INSTRUCTION) -> Column:
    """The instruction, the batch text and a final newline."""
    return F.concat(F.lit(instruction), col_of(text), F.lit("\n"))


def mask_email(c) -> Column:
    """First character, ``***``, then the text from the last @ on; a value
    without @ becomes ``***``."""
    e = col_of(c)
    masked = F.concat(F.substring(e, 1, 1), F.lit("***@"), F.substring_index(e, "@", -1))
    return F.when(F.instr(e, "@") > 0, masked).when(e.isNotNull(), F.lit("***"))


def mask_phone(c) -> Column:
    """Every digit but the last four replaced by ``#``; other characters kept."""
    return F.regexp_replace(col_of(c), r"[0-9](?=(?:[^0-9]*[0-9]){4})", "#")
