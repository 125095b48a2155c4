"""Conversations as training texts, with a mask of what a model learns to say. Built-in functions only.

Neighbouring turns of one role share a header:

    <|im_start|>user<|im_sep|>text<|im_end|><|im_start|>assistant<|im_sep|>text<|im_sep|>more<|im_end|>

Strings that a tokenizer may take for control tokens are escaped inside texts, so
no text can end its own turn, and escaping is undone exactly when a text is read back.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control strings of this template and of other common ones.
CONTROLS = [START, SEPARATOR, END, "<s>", "</s>", "<|endoftext|>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
_FIRST = f"([{re.escape(''.join(sorted({c[0] for c in CONTROLS})))}])"
_REST = rf"(?=\\*(?:{'|'.join(re.escape(c[1:]) for c in CONTROLS)}))"


def escaped(text: Column) -> Column:
    r"""Put one more backslash behind the first character of every control string, as in ``<\s>``.

    A string that already has some there gets one too, so that nothing is lost.
    """
    return F.regexp_replace(text, _FIRST + _REST, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _FIRST + r"\\" + _REST, "$1")


def format_chats(turns: DataFrame, learnt: tuple[str, ...] = ("assistant",), id_column: str = "conv_id",
                 turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss``, the parts of it to learn.

    ``loss`` has a (start, end) in characters for the text of every turn whose
    role is in ``learnt``. Turns come in ascending order of their number (nulls
    first), those of the same number by role and text; repeated rows are turns of
    their own. A null role or text is empty. Rows without an id are one conversation. Other columns are ignored,
    and an empty table gives an empty one. A conversation becomes one value, so
    it must fit into a task; the number of conversations has no bound.
    """
    said = F.struct(F.col(turn).alias("turn"), escaped(F.coalesce(F.col(role), F.lit(""))).alias("role"),
                    escaped(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    chats = turns.select(F.col(id_column), said.alias("said")).groupBy(id_column).agg(
        F.sort_array(F.collect_list("said")).alias("turns"))

    def add(made: Column, new: Column) -> Column:
        header = F.concat(F.when(made["role"].isNull(), "").otherwise(END), F.lit(START), new["role"], F.lit(SEPARATOR))
        lead = F.when(made["role"] == new["role"], SEPARATOR).otherwise(header)
        start = made["length"] + F.length(lead)
        end = start + F.length(new["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(new["role"].alias("role"), end.alias("length"),
                        F.concat(made["parts"], F.array(lead, new["text"])).alias("parts"),
                        F.when(new["role"].isin(*learnt), F.concat(made["loss"], span)).otherwise(made["loss"]).alias("loss"))

    nothing = F.struct(F.lit(None).cast("string").alias("role"), F.lit(0).alias("length"),
                       F.array().cast("array<string>").alias("parts"),
                       F.array().cast("array<struct<start:int,end:int>>").alias("loss"))
    made = chats.select(id_column, F.aggregate("turns", nothing, add).alias("made"))
    return made.select(id_column, F.concat(F.array_join("made.parts", ""), F.lit(END)).alias("formatted"),
                       F.col("made.loss").alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn of a formatted conversation, as they were."""
    def turns(block: Column) -> Column:
        parts = F.split(F.substring(block, len(START) + 1, 2**31 - 1), re.escape(SEPARATOR))
        return F.transform(F.slice(parts, 2, F.size(parts)), lambda text: F.struct(
            unescaped(F.get(parts, F.lit(0))).alias("role"), unescaped(text).alias("text")))

    blocks = F.split(formatted, re.escape(END))
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def learnt_text(formatted: Column, loss: Column) -> Column:
    """All text under the mask, as it was."""
    return F.array_join(F.transform(loss, lambda span: unescaped(
        F.substring(formatted, span["start"] + 1, span["end"] - span["start"]))), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """What formatted conversations give back: number and digest of their turns, and of the text to learn."""
    chats = format_chats(turns)
    back = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                        learnt_text(F.col("formatted"), F.col("loss")).alias("learnt"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
