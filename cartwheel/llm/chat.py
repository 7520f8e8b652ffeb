r"""Conversations as training text, with a mask of the tokens that a model learns to write.

A turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Inside roles
and texts, every ``<`` that is followed by any number of backslashes and a ``|``
gets one more backslash, so no control string can come from a text and the texts
can be read back exactly. A conversation is rendered whole and encoded once with
character offsets; the control strings are tokens of their own, so no token
reaches over the border of a text. Binary search finds the tokens of each
assistant text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

_CONTROL = re.compile(r"<(\\*)\|")
_SPANS = "array<struct<first:int,last:int>>"
_tokenizers: dict[str, Tokenizer] = {}


def escaped(text: str) -> str:
    return _CONTROL.sub(r"<\\\1|", text)


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _tokenizer(path: str) -> Tokenizer:
    if path not in _tokenizers:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens([START, SEPARATOR, END])
        _tokenizers[path] = tokenizer
    return _tokenizers[path]


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and where in it the assistant's texts are."""
    pieces, spans, at = [], [], 0
    for turn in turns:
        head = f"{START}{escaped(turn['role'] or '')}{SEPARATOR}"
        text = escaped(turn["text"] or "")
        at += len(head)
        if turn["role"] == "assistant":
            spans.append((at, at + len(text)))
        at += len(text) + len(END)
        pieces += [head, text, END]
    return "".join(pieces), spans


def format_conversations(turns: DataFrame, path: str | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, formatted (the whole text), token_ids, loss_tokens (ranges
    of tokens the model learns to write) and loss_spans (the same as ranges of
    characters, as the tokens' offsets give them). Turns are in the order of
    turn, equal ones in the order of role and text, null first; repeated rows
    stay. Null roles and texts count as empty. Rows with a null conv_id form one
    conversation. A conversation is one text, so it has to fit into a task.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        for batch in batches:
            texts, ids, tokens, chars = [], [], [], []
            for row in batch.column("turns"):
                text, spans = render(row.as_py())
                encoded = tokenizer.encode(text, add_special_tokens=False)
                ranges, covered = _aligned(encoded.offsets, spans)
                texts.append(text)
                ids.append(encoded.ids)
                tokens.append(ranges)
                chars.append(covered)
            spans_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(texts, pa.string()), pa.array(ids, pa.list_(pa.int32())),
                 pa.array(tokens, spans_type), pa.array(chars, spans_type)],
                ["conv_id", "formatted", "token_ids", "loss_tokens", "loss_spans"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(run, f"conv_id {kind}, formatted string, token_ids array<int>, loss_tokens {_SPANS}, "
                                 f"loss_spans {_SPANS}")


def _aligned(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> tuple[list[dict], list[dict]]:
    """Token ranges inside the sorted character ranges, and the characters those tokens cover."""
    bounds = np.array(offsets, dtype=np.int64).reshape(-1, 2)
    ranges, covered = [], []
    for start, end in spans:
        first = int(np.searchsorted(bounds[:, 0], start, "left"))
        last = int(np.searchsorted(bounds[:, 1], end, "right"))
        if first < last:
            ranges.append({"first": first, "last": last})
            covered.append({"first": int(bounds[first, 0]), "last": int(bounds[last - 1, 1])})
    return ranges, covered


def read_back(formatted: DataFrame) -> DataFrame:
    """What the output of ``format_conversations`` says, as counts and digests.

    conv_id, n_turns, turns_sha256 (role, newline, text, newline of each turn, as
    parsed from the formatted text), loss_chars and loss_sha256 (of the unescaped
    text that the loss covers) and formatted_chars.
    """
    turn = F.split("formatted", re.escape(END))
    parsed = F.transform(F.slice(turn, 1, F.size(turn) - 1), lambda t: F.concat(
        unescaped(F.substring_index(F.substr(t, F.lit(len(START) + 1)), SEPARATOR, 1)), F.lit("\n"),
        unescaped(F.substr(t, F.instr(t, F.lit(SEPARATOR)) + len(SEPARATOR))), F.lit("\n")))
    loss = F.concat_ws("", F.transform("loss_spans", lambda s: unescaped(
        F.substr("formatted", s["first"] + 1, s["last"] - s["first"]))))
    return formatted.select(
        "conv_id", F.size(parsed).cast("long").alias("n_turns"), F.sha2(F.concat_ws("", parsed), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
