"""Conversations as single training texts, with typed content parts.

A turn is a list of parts: text, image, audio or document. A visitor flattens them, in
order, into text and placeholders, and records what each placeholder stands for and how
many tokens it will take. Strings that a template or tokenizer could read as control
strings are escaped inside texts, and reading the text back restores them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PARTS = "array<struct<type:string,text:string,ref:string,amount:double>>"

# What common chat templates use to mark turns; a backslash after the first character disarms them.
_CONTROL = r"\||/?s>|/?INST\]|/?SYS>>"
_ARMED = re.compile(rf"([<\[])(\\*+)(?={_CONTROL})")
_DISARMED = re.compile(rf"([<\[]\\*)\\(?={_CONTROL})")
_PLACEHOLDER = re.compile(r"<\|(?:image|audio|document):[0-9]+\|>")

_RESULT = "struct<formatted:string,loss:array<struct<start:int,end:int>>," \
          "attachments:array<struct<turn:int,type:string,ref:string,tokens:bigint>>>"


def escape(text: str) -> str:
    return _ARMED.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return _DISARMED.sub(r"\1", text)


class PartVisitor:
    """Flattens the parts of a conversation and keeps the list of its attachments.

    ``amount`` is an image's number of pixels, the seconds of a recording, or the pages of a
    document; null counts as the least that takes a token.
    """

    pixels_per_token = 28 * 28
    tokens_per_second = 25
    tokens_per_page = 600

    def __init__(self) -> None:
        self.attachments: list[dict] = []
        self.turn = 0

    def visit_all(self, parts: Iterable[dict]) -> str:
        """The parts in order. Texts in a row are escaped as one, so no control string hides between them."""
        out = []
        for is_text, run in groupby(parts, lambda p: (p["type"] or "text") == "text"):
            out.append(escape("".join(p["text"] or "" for p in run)) if is_text else "".join(map(self.visit, run)))
        return "".join(out)

    def visit(self, part: dict) -> str:
        if part["type"] not in ("image", "audio", "document"):
            raise ValueError(f"unknown type of content part: {part['type']}")
        return getattr(self, part["type"])(part)

    def image(self, part: dict) -> str:
        return self._attach(part, (part["amount"] or 0) / self.pixels_per_token)

    def audio(self, part: dict) -> str:
        return self._attach(part, (part["amount"] or 0) * self.tokens_per_second)

    def document(self, part: dict) -> str:
        return self._attach(part, (part["amount"] or 0) * self.tokens_per_page)

    def _attach(self, part: dict, tokens: float) -> str:
        self.attachments.append({"turn": self.turn, "type": part["type"], "ref": part["ref"], "tokens": max(1, math.ceil(tokens))})
        return f"<|{part['type']}:{len(self.attachments) - 1}|>"


def format_turns(turns: Iterable[dict], learn: str = "assistant") -> dict:
    """The text of a conversation, the spans to learn from (code points) and its attachments."""
    visitor, out, at, loss = PartVisitor(), [], 0, []
    for visitor.turn, turn in enumerate(turns):
        body = visitor.visit_all(turn["parts"] if turn["parts"] is not None else ())
        head = f"{TURN}{escape(turn['role'] or '')}{TEXT}"
        if turn["role"] == learn:
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return {"formatted": "".join(out), "loss": loss, "attachments": visitor.attachments}


def _texts(body: str) -> str:
    """The texts of a turn, without placeholders. Each was escaped by itself."""
    return "".join(map(unescape, _PLACEHOLDER.split(body)))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted conversation, without placeholders."""
    turns = []
    for piece in formatted.split(TURN)[1:]:
        role, _, body = piece.partition(TEXT)
        turns.append((unescape(role), _texts(body.removesuffix(END))))
    return turns


def read_loss(formatted: str, loss: Iterable[dict]) -> str:
    """The text to learn from, unescaped, without placeholders or anything between the spans."""
    return "".join(_texts(formatted[s["start"]:s["end"]]) for s in loss)


def format_chats(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: ``key, formatted, loss, attachments``.

    ``turns`` has ``key, turn, role`` and ``parts`` (see ``PARTS``). Turns are put in order
    of ``turn``; equal numbers by role, then parts, and repeated rows all stay. A null role or
    text is empty, null parts make an empty turn. Other columns aren't read. A conversation is
    one text, so its size is bounded by what one task can hold.
    """
    @F.pandas_udf(_RESULT)
    def formatted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for chats in batches:
            yield pd.DataFrame([format_turns(c) for c in chats], columns=["formatted", "loss", "attachments"])

    chats = turns.groupBy(key).agg(F.array_sort(F.collect_list(
        F.struct("turn", "role", F.col("parts").cast(PARTS).alias("parts")))).alias("turns"))
    return chats.select(key, formatted("turns").alias("chat")).select(key, "chat.*")


def chat_digests(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """What formatted conversations hold when they are read back, as counts and SHA-256 digests.

    ``chats`` is the result of ``format_chats``: repeated rows and null keys keep a row each, an empty
    conversation has zero counts and the digest of an empty text.
    """
    @F.pandas_udf("struct<n_turns:bigint,turns:string,loss:string>")
    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, masks in batches:
            turns = [read_turns(t) for t in texts]
            yield pd.DataFrame({"n_turns": [len(t) for t in turns],
                                "turns": ["".join(f"{role}\n{text}\n" for role, text in t) for t in turns],
                                "loss": [read_loss(t, m) for t, m in zip(texts, masks)]})

    digest = lambda c: F.sha2(F.col(c), 256)
    tokens: Column = F.aggregate("attachments", F.lit(0).cast("long"), lambda a, x: a + x["tokens"])
    return chats.select("*", read("formatted", "loss").alias("read")).select(
        key, "read.n_turns", digest("read.turns").alias("turns_sha256"), F.length("read.loss").cast("long").alias("loss_chars"),
        digest("read.loss").alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"), tokens.alias("attachment_tokens"))
