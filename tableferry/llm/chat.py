"""Chat formatting: conversations become training text with a loss flag on every segment.

A declarative ``Template`` names the marks around each role's turns, the roles whose text is learned,
and the turns that may follow each role.  Walking a conversation is a finite-state machine over roles.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = "array<struct<text:string,loss:boolean>>"


@dataclass(frozen=True)
class Template:
    """Marks and turn order of a chat format.

    ``marks`` gives the opening and closing mark of each role.  Any other role is written as
    ``other[0] + role + other[1] + text + other[2]``.  ``follows`` maps a state (the last role, or
    ``start``) to the roles that may come next; a conversation may end after the roles in ``final``.
    """

    marks: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("<s>", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("<<ROLE>>", "<</ROLE>>", "<</TURN>>")
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            "start": frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )
    final: frozenset[str] = frozenset({"assistant"})

    def controls(self) -> list[str]:
        return [*(m for pair in self.marks.values() for m in pair), *self.other]


class Formatter:
    """Applies a template to turns, and reads turns back from formatted text.

    Inside texts a backslash is doubled, and one is put after the first character of every control
    string, so a text can never open or close a turn and ``unescape`` restores it exactly.
    """

    def __init__(self, template: Template):
        self.template = template
        controls = template.controls()
        assert not any("\\" in c or len(c) < 2 for c in controls), "marks need two characters and no backslash"
        self._inside = re.compile("|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in controls))
        opening = "|".join(re.escape(a) for a, _ in template.marks.values())
        self._opening = re.compile(f"{opening}|{re.escape(template.other[0])}")
        self._roles = {a: (role, b) for role, (a, b) in template.marks.items()}

    def escape(self, text: str) -> str:
        return self._inside.sub(r"\\", text.replace("\\", "\\\\"))

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def segments(self, turns: Iterable[tuple[str, str]]) -> list[tuple[str, bool]]:
        out = []
        for role, text in turns:
            a, b = self.template.marks.get(role) or (
                self.template.other[0] + self.escape(role) + self.template.other[1],
                self.template.other[2],
            )
            out += [(a, False), (self.escape(text), role in self.template.learned), (b, False)]
        return out

    def valid(self, roles: Iterable[str]) -> bool:
        state = "start"
        for role in roles:
            if role not in self.template.follows.get(state, ()):
                return False
            state = role
        return state in self.template.final

    def parse(self, text: str) -> Iterator[tuple[str, str]]:
        """The (role, text) turns of formatted text."""
        at = 0
        while at < len(text):
            mark = self._opening.match(text, at)
            if not mark:
                raise ValueError(f"no turn begins at character {at}")
            at = mark.end()
            if mark[0] == self.template.other[0]:
                end = text.index(self.template.other[1], at)
                role, closing = self.unescape(text[at:end]), self.template.other[2]
                at = end + len(self.template.other[1])
            else:
                role, closing = self._roles[mark[0]]
            end = text.index(closing, at)
            yield role, self.unescape(text[at:end])
            at = end + len(closing)


def format_conversations(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``valid_order`` and its ``segments`` (text, loss).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are
    ordered by number, then role, then text, nulls first, so ties and repeated rows have one order and
    all are kept.  A null role or text is empty.  Turns with a null ``conv_id`` form one conversation.
    Conversations in an order that the template does not allow are formatted too and marked as such.
    """
    formatter = Formatter(template or Template())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            said = [[(t["role"] or "", t["text"] or "") for t in turns] for turns in batch["turns"]]
            yield pd.DataFrame(
                {
                    "conv_id": batch["conv_id"],
                    "valid_order": [formatter.valid(role for role, _ in x) for x in said],
                    "segments": [[{"text": t, "loss": on} for t, on in formatter.segments(x)] for x in said],
                }
            )

    key = turns.schema["conv_id"].dataType.simpleString()
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
        .mapInPandas(run, f"conv_id {key}, valid_order boolean, segments {SEGMENTS}")
    )


def read_back(formatted: DataFrame, template: Template | None = None) -> DataFrame:
    """Adds ``turns`` (role, text), parsed from the joined segments, and ``learned``, the text under loss."""
    formatter = Formatter(template or Template())

    @F.pandas_udf("array<struct<role:string,text:string>>")
    def parse(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: [{"role": r, "text": t} for r, t in formatter.parse(x)])

    @F.pandas_udf("string")
    def unescape(texts: pd.Series) -> pd.Series:
        return texts.map(formatter.unescape)

    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), "")
    return (
        formatted.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
        .withColumn("turns", parse("formatted"))
        .withColumn("learned", unescape(learned))
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and digest what was read."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(format_conversations(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid_order",
    )
