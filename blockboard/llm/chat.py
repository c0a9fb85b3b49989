"""Chat formatting with loss masks, for any template.

A template is a function from turns to text and stays a black box.  Rendering the
conversation turn by turn and comparing consecutive outputs shows where each turn
lies.  If an output does not begin with the one before, the template rewrites
history, and positions in it can't be trusted.  Rendering a turn with two stand-in
texts shows which part of its span is the text itself.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

Turn = tuple[str, str]
#: Two stand-ins without a common first or last character.
PROBES = ("x", "y")
_CONTROL = re.compile(r"[\\#<:]")
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.)*)</turn>\n", re.S)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn as ``### role: text</turn>``.

    A backslash goes before every character that a mark could begin with, so no
    text can pass for a mark and ``unescaped`` gives it back.
    """
    escaped = [(_CONTROL.sub(r"\\\g<0>", role), _CONTROL.sub(r"\\\g<0>", text)) for role, text in turns]
    return "".join(f"### {role}: {text}</turn>\n" for role, text in escaped)


def unescaped(text: str) -> str:
    """The text that ``marked_turns`` escaped."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` made ``formatted`` from."""
    return [(unescaped(role), unescaped(text)) for role, text in _TURN.findall(formatted)]


def locate(turns: list[Turn], template: Callable[[list[Turn]], str]) -> tuple[str, list[tuple[int, int]], bool]:
    """The formatted conversation, each text's (start, end) in it, and whether history stayed as it was."""
    before, spans, stable = template([]), [], True
    for k, (role, text) in enumerate(turns):
        now = template(turns[: k + 1])
        stable &= now.startswith(before)
        one, other = (template([*turns[:k], (role, probe)]) for probe in PROBES)
        head = len(os.path.commonprefix([one, other]))
        tail = len(os.path.commonprefix([one[::-1], other[::-1]]))
        spans.append((head, len(now) - tail))
        before = now
    return before, spans if stable else [], stable


def format_conversations(
    rows: DataFrame, template: Callable[[list[Turn]], str] = marked_turns, learned: str = "assistant"
) -> DataFrame:
    """One row per conversation: conv_id, ``formatted``, ``loss`` and ``stable``.

    ``rows`` has conv_id, turn, role and text, one row per turn.  ``loss`` lists
    the (start, end) of the texts of role ``learned`` in ``formatted``; it is empty
    and ``stable`` false if the template rewrites history.  NULL role or text
    counts as empty.  Rows with the same turn number are all kept, in order of role
    and text; rows without conv_id form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            made = []
            for turns in frame["turns"]:
                turns = [(x["role"], x["text"]) for x in turns]
                formatted, spans, stable = locate(turns, template)
                loss = [{"start": a, "end": b} for (role, _), (a, b) in zip(turns, spans) if role == learned]
                made.append((formatted, loss, stable))
            yield pd.DataFrame(made, columns=["formatted", "loss", "stable"]).assign(conv_id=frame["conv_id"].array)

    kind = dict(rows.dtypes)["conv_id"]
    return talks.mapInPandas(
        run, f"formatted string, loss array<struct<start: int, end: int>>, stable boolean, conv_id {kind}"
    )


def digested(formatted: DataFrame) -> DataFrame:
    """Counts and hashes read back from conversations in the default template.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for
    each turn), loss_chars, loss_sha256 (of all text under the loss mask) and
    formatted_chars.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            made = []
            for text, loss in zip(frame["formatted"], frame["loss"]):
                turns = read_turns(text)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                learned = "".join(unescaped(text[x["start"] : x["end"]]) for x in loss)
                hashes = [hashlib.sha256(x.encode()).hexdigest() for x in (said, learned)]
                made.append((len(turns), hashes[0], len(learned), hashes[1], len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pd.DataFrame(made, columns=names).assign(conv_id=frame["conv_id"].array)

    kind = dict(formatted.dtypes)["conv_id"]
    made = formatted.mapInPandas(
        run,
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
        f"conv_id {kind}",
    )
    return made.select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
