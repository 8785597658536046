"""Chat transcripts rendered to plain text that parses back to the same turns.

One turn is rendered as::

    ### role: text
    </turn>

``### `` and ``</turn>`` are the control strings.  Inside a text, a control
string with backslashes before it stands for itself with one backslash less.
A renderer first writes the text as it is and parses the result; where the
parser recovers anything else, it escapes the control strings with one more
backslash each and checks again that the recovered turn is identical.  Roles
are percent-encoded.

A conversation's transcript is the concatenation of its segments in order.
Segments stay rows, so that a conversation of any length never has to fit into
one cell, and a turn's rendering depends on that turn alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>"
_HEADER = re.compile(r"### ([^:\s]*): ")
_CONTROL = re.compile(r"(\\*)(### |</turn>)")


class GrammarError(ValueError):
    """The transcript does not follow the turn grammar."""


def _read_turn(text: str, at: int) -> tuple[str, str, int]:
    """Role, text and end of the turn that starts at ``at``."""
    header = _HEADER.match(text, at)
    if not header:
        raise GrammarError(f"no turn starts at {at}")
    pieces, done = [], header.end()
    for found in _CONTROL.finditer(text, done):
        slashes, control = found.groups()
        if slashes:
            pieces += [text[done:found.start()], slashes[1:], control]
            done = found.end()
        elif control == CLOSE and text[found.start() - 1] == "\n" and text[found.end():found.end() + 1] == "\n":
            pieces.append(text[done:found.start() - 1])
            return unquote(header[1]), "".join(pieces), found.end() + 1
        else:
            raise GrammarError(f"stray {control!r} at {found.start()}")
    raise GrammarError(f"the turn at {at} has no end")


def parse_turns(transcript: str) -> Iterator[tuple[str, str]]:
    """The (role, text) turns of a transcript; raises GrammarError on anything else."""
    at = 0
    while at < len(transcript):
        role, text, at = _read_turn(transcript, at)
        yield role, text


def _parses_to(segment: str, role: str, text: str) -> bool:
    try:
        return list(parse_turns(segment)) == [(role, text)]
    except GrammarError:
        return False


def render_turn(role: str, text: str) -> str:
    """The turn's segment, escaped as far as it must be to parse back to the same turn."""
    head, tail = f"{OPEN}{quote(role, safe='')}: ", f"\n{CLOSE}\n"
    if _parses_to(head + text + tail, role, text):
        return head + text + tail
    segment = head + _CONTROL.sub(r"\\\g<0>", text) + tail
    if not _parses_to(segment, role, text):
        raise GrammarError(f"a turn of {role!r} can't be rendered")
    return segment


def render_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One segment per row of ``turns``: conversation, turn, source_role, source_text order keys and segment.

    Null roles and texts count as empty.  Rows of a conversation follow each
    other by turn (null first), then role, then text; repeated rows stay.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())
            segments = pa.array([render_turn(r, t) for r, t in pairs], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("conversation"), batch.column("turn"), segments],
                                             ["conversation", "turn", "segment"])

    source = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                          F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kinds = dict(source.dtypes)
    return source.mapInArrow(render, f"conversation {kinds['conversation']}, turn {kinds['turn']}, segment string")


def read_back(segments: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Parse rendered conversations and digest what was recovered, one row per conversation.

    The loss mask covers the texts of role ``learn_from``.  Each conversation is
    streamed through one task in order, turn by turn, so memory stays bounded by
    one turn; a hash over a whole conversation can't be split further.
    """
    kind = dict(segments.dtypes)["conversation"]
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def closed() -> tuple:
            return (current[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])

        for batch in batches:
            done = []
            for key, segment in zip(batch.column("conversation").to_pylist(), batch.column("segment").to_pylist()):
                if current != (key,):
                    if current:
                        done.append(closed())
                    current, state = (key,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse_turns(segment):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                    if role == learn_from:
                        state[2] += len(text)
                        state[3].update(text.encode())
                state[4] += len(segment)
            yield from rows(done)
        if current:
            yield from rows([closed()])

    def rows(done: list[tuple]) -> Iterator[pa.RecordBatch]:
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(columns, row)) for row in done], schema)

    schema = pa.schema([("conv_id", pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()),
                        ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return (segments.repartition("conversation").sortWithinPartitions("conversation", "turn", "segment")
            .mapInArrow(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                "loss_sha256 string, formatted_chars long"))
